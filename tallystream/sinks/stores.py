"""Key-value hash, search index and relational-table writers.

Each writer runs on the executors through ``foreachPartition``: one client per partition,
requests batched. In a stream, call them from ``foreachBatch``; replays are safe because the
hash holds totals (last write wins), documents carry stable ids, and table rows are inserted
in one transaction with their identities, only when these are new.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def _chunks(rows: Iterable, size: int):
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def redis_client_factory(host: str = "localhost", port: int = 6379, **kwargs) -> Callable:
    """A factory of redis-py clients (the package must be installed on the executors)."""
    def make():
        import redis
        return redis.Redis(host=host, port=port, **kwargs)
    return make


def write_hash_fields(df: DataFrame, client_factory: Callable, batch_size: int = 500) -> None:
    """``HSET hash field value`` for every row of (hash, field, value), pipelined in batches.
    Rows of one field must not appear twice in ``df`` (aggregate first)."""
    def write_partition(rows):
        client = client_factory()
        try:
            for chunk in _chunks(rows, batch_size):
                by_hash: dict[str, dict[str, str]] = {}
                for row in chunk:
                    by_hash.setdefault(row["hash"], {})[row["field"]] = row["value"]
                for name, mapping in by_hash.items():
                    client.hset(name, mapping=mapping)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select("hash", "field", "value").foreachPartition(write_partition)


def http_bulk_poster(base_url: str, timeout: float = 30.0) -> Callable:
    """A factory of posters sending ``_bulk`` NDJSON bodies to a search service over HTTP."""
    def make():
        import urllib.request

        def post(body: str) -> None:
            request = urllib.request.Request(base_url.rstrip("/") + "/_bulk", data=body.encode("utf-8"),
                                             headers={"Content-Type": "application/x-ndjson"}, method="POST")
            with urllib.request.urlopen(request, timeout=timeout) as response:
                reply = json.loads(response.read() or b"{}")
                if reply.get("errors"):
                    raise RuntimeError("bulk request had item errors")
        return post
    return make


def index_documents(df: DataFrame, poster_factory: Callable, bulk_actions: int = 10,
                    doc_type: str | None = None) -> None:
    """Index rows of (index, doc_id, source) in bulk requests of ``bulk_actions`` actions.
    ``source`` is sent as received (it must be one JSON object); the id makes a replay
    overwrite instead of adding a document. Each partition sends its own requests, so the
    request rate grows with the cluster; at billions of documents raise ``bulk_actions`` (to
    hundreds or thousands) as far as the service accepts."""
    def write_partition(rows):
        post = poster_factory()
        for chunk in _chunks(rows, bulk_actions):
            lines = []
            for row in chunk:
                action = {"_index": row["index"], "_id": row["doc_id"]}
                if doc_type:
                    action["_type"] = doc_type
                lines.append(json.dumps({"index": action}))
                lines.append(row["source"].replace("\n", " ").replace("\r", " "))
            post("\n".join(lines) + "\n")

    df.select("index", "doc_id", "source").foreachPartition(write_partition)


def insert_once(df: DataFrame, url: str, table: str, properties: dict, key_cols: list[str], value_cols: list[str],
                batch_size: int = 1000, attempts: int = 3) -> None:
    """Insert the ``value_cols`` of each row into a relational table, in that order, once for each ``key_cols``.

    The table needs no key columns: the keys of stored rows are kept in ``<table>_ids``. Executors first write the rows
    to a staging table. One transaction then moves those with new keys into both tables, so a batch that is
    broken off leaves nothing and a repeated one adds nothing. A task that wrote its rows twice is noticed, and the
    batch staged again. Tables that are missing are created. Credentials come from ``properties``.
    """
    spark, ids = df.sparkSession, f"{table}_ids"
    rows = df.dropDuplicates(key_cols).select(*key_cols, *value_cols)
    quote = _identifier_quote(url)
    keys, values = (", ".join(map(quote, cols)) for cols in (key_cols, value_cols))
    for name, cols in ((table, value_cols), (ids, key_cols)):
        if not _table_exists(spark, url, name, properties):
            rows.select(*cols).limit(0).write.jdbc(url, name, mode="append", properties=properties)
            if name == ids:
                _run_transaction(spark, url, properties, [f"CREATE UNIQUE INDEX {ids}_key ON {ids} ({keys})"])
    for attempt in range(attempts):
        staged = f"{table}_{uuid.uuid4().hex[:12]}"
        same = " AND ".join(f"i.{quote(k)} = s.{quote(k)}" for k in key_cols)
        new = f"FROM {staged} s WHERE NOT EXISTS (SELECT 1 FROM {ids} i WHERE {same})"
        try:
            rows.write.option("batchsize", batch_size).jdbc(url, staged, properties=properties)
            copies = f"(SELECT {keys} FROM {staged} GROUP BY {keys} HAVING COUNT(*) > 1) c"
            if spark.read.jdbc(url, copies, properties=properties).isEmpty():
                _run_transaction(spark, url, properties, [f"INSERT INTO {table} SELECT {values} {new}", f"INSERT INTO {ids} SELECT {keys} {new}"])
                return
        finally:
            if _table_exists(spark, url, staged, properties):
                _run_transaction(spark, url, properties, [f"DROP TABLE {staged}"])
    raise RuntimeError(f"tasks wrote rows twice in each of {attempts} attempts")


def _run_transaction(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Runs all statements in the database or, if one fails, none."""
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, str(value))
    if "driver" in properties:
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        none = SparkContext._gateway.new_array(jvm.java.lang.Class, 0)
        driver = loader.loadClass(properties["driver"]).getDeclaredConstructor(none).newInstance(SparkContext._gateway.new_array(jvm.java.lang.Object, 0))
    else:
        driver = jvm.java.sql.DriverManager.getDriver(url)
    connection = driver.connect(url, settings)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for text in statements:
            statement.executeUpdate(text)
        connection.commit()
    except Py4JJavaError:
        connection.rollback()
        raise
    finally:
        connection.close()


def _table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    try:
        return bool(spark.read.jdbc(url, table, properties=properties).columns)
    except Py4JJavaError as error:
        if _missing_table(error):
            return False
        raise


def _identifier_quote(url: str) -> Callable[[str], str]:
    """Quotes column names the way Spark's JDBC writer created them."""
    if url.startswith(("jdbc:mysql", "jdbc:mariadb")):
        return lambda name: "`" + name.replace("`", "``") + "`"
    return lambda name: '"' + name.replace('"', '""') + '"'


# SQL states of "no such table": the SQL standard's for ODBC and JDBC, PostgreSQL's and Derby's.
MISSING_TABLE_STATES = ("42S02", "42P01", "42X05")


def _missing_table(error: Py4JJavaError) -> bool:
    cause = error.java_exception
    while cause is not None:
        if is_instance_of(SparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() in MISSING_TABLE_STATES
        cause = cause.getCause()
    return False
