"""Sinks write what they should, and replays add nothing."""

import glob
import json
import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.utils import AnalysisException

from tallystream.plans.words import count_words
from tallystream.sinks import stores
from tallystream.sinks.files import read_csv, tap, write_batch_partition, write_csv
from tallystream.sinks.stores import index_documents, insert_once, write_hash_fields
from tallystream.sinks.topic import land_once

LINES = ["a b a", "a  b", " a", "a ", "", "  ", "a\tb", "x,y A", "\u0001"]


def test_csv_round_trip_and_refusal(spark, tmp_path):
    counts = count_words(spark.createDataFrame([(v,) for v in LINES], "value string"))
    out = str(tmp_path / "wc")
    write_csv(counts, out)
    back = read_csv(spark, out, "word string, cnt long")
    assert {(r["word"], r["cnt"]) for r in back.collect()} == {
        ("a", 5), ("b", 2), ("", 3), ("a\tb", 1), ("x,y", 1), ("A", 1), ("\u0001", 1)}
    text = "".join(open(p).read() for p in glob.glob(out + "/part-*"))
    assert '"x,y",1' in text and '"",3' in text
    with pytest.raises(AnalysisException):
        write_csv(counts, out)


def test_tap_lines(spark):
    df = spark.createDataFrame([("a", 1000, 1), ("b", -5, 1)], "key string, ts long, n int")
    assert sorted(r["line"] for r in tap(df, "detail", ["key", "ts", "n"]).collect()) == [
        "detail> (a,1000,1)", "detail> (b,-5,1)"]


class FileHashClient:
    """A stand-in for a key-value store client (made up for the test): appends every HSET to
    a file so the test can replay the writes in order."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def hset(self, name, mapping):
        with open(self.path, "a") as out:
            out.write(json.dumps({"hash": name, "mapping": mapping}) + "\n")


def fold_hash(folder):
    state = {}
    for path in sorted(glob.glob(os.path.join(folder, "*.jsonl")), key=os.path.getmtime):
        for line in open(path):
            item = json.loads(line)
            state.setdefault(item["hash"], {}).update(item["mapping"])
    return state


def test_hash_store_replay_keeps_totals(spark, tmp_path):
    folder = str(tmp_path / "hash")
    os.makedirs(folder)
    rows = [("channel_sum", f"ch{i}", str(i * 3)) for i in range(40)] + [("channel_sum", "", "7")]
    df = spark.createDataFrame(rows, "hash string, field string, value string").repartition(3)
    write_hash_fields(df, lambda: FileHashClient(folder), batch_size=7)
    write_hash_fields(df, lambda: FileHashClient(folder), batch_size=7)
    assert fold_hash(folder) == {"channel_sum": {f: v for _, f, v in rows}}


def file_poster(folder):
    """Posters that write every bulk request to a file."""
    def make():
        def post(body):
            with open(os.path.join(folder, f"{uuid.uuid4().hex}.ndjson"), "w") as out:
                out.write(body)
        return post
    return make


def test_search_index_bulks_of_ten_with_stable_ids(spark, tmp_path):
    folder = str(tmp_path / "bulk")
    os.makedirs(folder)

    poster_factory = file_poster(folder)
    docs = [("app_startup", f"app_startup-0-{i}", json.dumps({"mid": f"m{i}", "x": {"y": i}})) for i in range(25)]
    df = spark.createDataFrame(docs, "index string, doc_id string, source string").repartition(2)
    index_documents(df, poster_factory, bulk_actions=10)
    index_documents(df, poster_factory, bulk_actions=10)
    ids = []
    for path in glob.glob(os.path.join(folder, "*.ndjson")):
        lines = open(path).read().splitlines()
        assert len(lines) <= 20 and len(lines) % 2 == 0
        for action, source in zip(lines[::2], lines[1::2]):
            ids.append(json.loads(action)["index"]["_id"])
            json.loads(source)
    assert len(ids) == 50 and set(ids) == {d[1] for d in docs}


def embedded_database():
    """URL and properties of a new in-memory database."""
    return f"jdbc:derby:memory:tally{uuid.uuid4().hex[:8]};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_insert_once(spark):
    # Rows made up for the test.
    url, props = embedded_database()
    rows = [(0, i, f"m{i}", None if i % 3 else f"u{i}", 1000 + i) for i in range(30)]
    schema = "kafka_partition int, msg_offset long, mid string, uid string, ts long"
    keys, values = ["kafka_partition", "msg_offset"], ["mid", "uid", "ts"]
    # The caller's table names its columns otherwise.
    stores._run_transaction(spark, url, props, ["CREATE TABLE z_startup (device VARCHAR(20), person VARCHAR(20), started BIGINT)"])
    insert_once(spark.createDataFrame(rows, schema), url, "z_startup", props, keys, values, batch_size=8)
    more = spark.createDataFrame([*rows, *rows, (1, 5, "m5", None, 1005)], schema)
    insert_once(more, url, "z_startup", props, keys, values, batch_size=8)
    stored = [tuple(r) for r in spark.read.jdbc(url, "z_startup", properties=props).collect()]
    assert sorted(stored, key=str) == sorted([r[2:] for r in rows] + [("m5", None, 1005)], key=str)
    left = spark.read.jdbc(url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t", properties=props)
    assert {r[0] for r in left.collect()} == {"Z_STARTUP", "Z_STARTUP_IDS"}


def test_a_batch_that_fails_in_the_database_leaves_nothing(spark):
    url, props = embedded_database()
    stores._run_transaction(spark, url, props, ["CREATE TABLE t (word VARCHAR(5))"])
    rows = spark.createDataFrame([(1, "short"), (2, "much too long")], "id long, word string")
    with pytest.raises(Py4JJavaError):
        insert_once(rows, url, "t", props, ["id"], ["word"])
    assert spark.read.jdbc(url, "t", properties=props).count() == spark.read.jdbc(url, "t_ids", properties=props).count() == 0
    insert_once(rows.where("id = 1"), url, "t", props, ["id"], ["word"])
    assert spark.read.jdbc(url, "t", properties=props).count() == 1


def test_landing_twice_adds_nothing(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "startup_raw.parquet"))
    table = str(tmp_path / "landed")
    land_once(spark, raw, table)
    land_once(spark, raw, table)
    landed = spark.read.parquet(table)
    distinct = raw.dropDuplicates(["topic", "kafka_partition", "msg_offset"]).count()
    assert landed.count() == distinct
    assert landed.dropDuplicates(["topic", "kafka_partition", "msg_offset"]).count() == distinct


def test_batch_partition_replay_overwrites(spark, tmp_path):
    out = str(tmp_path / "rejects")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "msg_offset long, value string")
    write_batch_partition(df, out, 3)
    write_batch_partition(df, out, 3)
    write_batch_partition(df.limit(1), out, 4)
    assert spark.read.parquet(out).count() == 3


def test_word_count_job_over_text_files(spark, tmp_path):
    from tallystream.plans.words import word_count_files

    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up text files; the second has Windows line ends, kept inside the last token.
    (folder / "a.txt").write_text("a b a\na  b\n a\na \n\n  \na\tb\nx,y A\n")
    (folder / "b.txt").write_bytes(b"a b\r\nb\r\n")
    counts = word_count_files(spark, str(folder), str(tmp_path / "out"), str(tmp_path / "printed"))
    assert {(r["word"], r["cnt"]) for r in counts.collect()} == {
        ("a", 6), ("b", 2), ("b\r", 2), ("", 3), ("a\tb", 1), ("x,y", 1), ("A", 1)}
    printed = spark.read.text(str(tmp_path / "printed")).collect()
    assert "(a,6)" in {r["value"] for r in printed}


def test_relational_table_writer_orders_columns_and_skips_replays(spark):
    from tallystream.streaming.outputs import relational_table

    url, props = embedded_database()
    # Decoded records made up for the test.
    batch = spark.createDataFrame(
        [(0, 1, "m1", "u1", "appstore", "north", 1000), (0, 2, "m2", None, "web", None, 2000)],
        "kafka_partition int, msg_offset long, mid string, uid string, ch string, area string, ts long")
    write = relational_table(url, "z_startup", props)
    write(batch, 0)
    write(batch, 0)
    stored = spark.read.jdbc(url, "z_startup", properties=props)
    assert stored.columns == ["mid", "uid", "ch", "area", "ts"]
    assert stored.count() == 2


def test_an_old_copy_adds_only_its_own_range(spark):
    from tallystream.sinks.ranges import touched_ranges

    rows = [("t", 0, n) for n in [5, *range(900, 925)]] + [("t", 1, 7)]
    batch = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long")
    assert touched_ranges(batch, ["topic", "kafka_partition"], "msg_offset", block=10) == [
        ({"topic": "t", "kafka_partition": 0}, 5, 5), ({"topic": "t", "kafka_partition": 0}, 900, 924),
        ({"topic": "t", "kafka_partition": 1}, 7, 7)]
