"""Start-up log jobs: decoding, per-channel counts, windows, routes and sink payloads.

All jobs read ``startup_raw`` (records of topic ``app_startup`` as landed). Repeated
deliveries of a record are removed by identity (topic, partition, offset). Arrival order is
``kafka_ts, kafka_partition, msg_offset``. Channels are exact strings: case, spaces and
look-alike characters make different channels, and a null channel is a group of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.startup_log import (STARTUP_LOG_FIELDS, decode_startup_log, is_json_object_text,
                                     render_startup_log, strip_json_ws)
from ..operators.changelog import adds_only, retract_log
from ..operators.lateness import late_rows
from ..operators.ordered import (DEFAULT_ROWS_PER_BUCKET, bucket_width, count_window, floor_bucket,
                                 running_count, running_sum)
from ..operators.routing import merge_routes, route_totals as _route_totals, select_route, split_routes
from ..operators.windows import sliding, tumbling
from ..sources.tables import read_table
from ..sources.topic import (LANDED_SCHEMA, OFFSETS_SCHEMA, RECORD_ID, consumer_lag, current_commits,
                             distinct_records, land_records, not_yet_read, pending_records)

TOPIC = "app_startup"
CONSUMER_GROUP = "startup_app"
ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "msg_offset", "topic"]
RECORD_COLUMNS = ["kafka_partition", "msg_offset", *STARTUP_LOG_FIELDS]


def startup_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic records of ``folder``."""
    return read_table(spark, folder, "startup_raw", LANDED_SCHEMA)


def group_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer groups' commit history of ``folder``."""
    return read_table(spark, folder, "group_offsets", OFFSETS_SCHEMA)


def _decoded_all(raw: DataFrame, with_value: bool = False,
                 fields: list[str] | tuple[str, ...] = STARTUP_LOG_FIELDS) -> DataFrame:
    """Every delivered row with its decode result (before removing repeated deliveries);
    the raw message text is carried along only when ``with_value``."""
    keep = [*RECORD_ID, "kafka_ts", *(["value"] if with_value else [])]
    return decode_startup_log(raw.select(*RECORD_ID, "kafka_ts", "value"), keep=keep, fields=fields)


def decoded_records(raw: DataFrame, extra: list[str] | None = None,
                    fields: list[str] | tuple[str, ...] = STARTUP_LOG_FIELDS) -> DataFrame:
    """Distinct decoded records: kafka_partition, msg_offset, the record ``fields`` (all
    twelve by default, in record order), then ``extra`` columns (from topic, kafka_ts). Only
    the decoded columns asked for cross the shuffle that removes repeated deliveries."""
    extra = list(extra or [])
    fields = [name for name in STARTUP_LOG_FIELDS if name in set(fields)]
    dec = _decoded_all(raw, fields=fields).where(F.col("decoded"))
    keep = list(dict.fromkeys([*RECORD_ID, *extra, *fields]))
    return distinct_records(dec.select(*keep)).select("kafka_partition", "msg_offset", *fields, *extra)


def _arrival_bucket(raw: DataFrame, rows_per_bucket: int):
    arrival_ms = F.unix_millis(F.col("kafka_ts"))
    width = bucket_width(raw, arrival_ms, rows_per_bucket)
    return floor_bucket(arrival_ms, width)


def _channel_positions(raw: DataFrame, rows_per_bucket: int, out: str = "cnt") -> DataFrame:
    """Each distinct decoded record with its 1-based position among its channel's records in
    arrival order. Removing repeated deliveries happens inside the same shuffle."""
    dec = _decoded_all(raw, fields=["ch"]).where(F.col("decoded")).select(*RECORD_ID, "kafka_ts", "ch")
    return running_count(dec, ["ch"], ARRIVAL_ORDER, _arrival_bucket(raw, rows_per_bucket),
                         out=out, dedupe_on=RECORD_ID)


# -- decoding -----------------------------------------------------------------------------

def decode_startup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed start-up records, one per distinct decodable message."""
    return decoded_records(startup_raw(spark, folder))


def startup_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: distinct records whose message does not decode, with the raw value."""
    dec = _decoded_all(startup_raw(spark, folder), with_value=True).where(~F.col("decoded"))
    return distinct_records(dec.select(*RECORD_ID, "value")).select("kafka_partition", "msg_offset", "value")


def land_startup_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a replayable table: one row per record identity, values untouched."""
    return land_records(startup_raw(spark, folder))


# -- per-channel running values -------------------------------------------------------------

def channel_running_count(spark: SparkSession, folder: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every record with its channel's running record count in arrival order."""
    ranked = _channel_positions(startup_raw(spark, folder), rows_per_bucket)
    return ranked.select("kafka_partition", "msg_offset", "ch", "cnt")


def channel_running_reduce(spark: SparkSession, folder: str,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running fold of (ch, 1) pairs per channel by addition, emitted at every record."""
    raw = startup_raw(spark, folder)
    pairs = (_decoded_all(raw, fields=["ch"]).where(F.col("decoded"))
             .select(*RECORD_ID, "kafka_ts", "ch", F.lit(1).cast("long").alias("n")))
    folded = running_sum(pairs, ["ch"], ARRIVAL_ORDER, _arrival_bucket(raw, rows_per_bucket),
                         value="n", out="cnt", dedupe_on=RECORD_ID)
    return folded.select("kafka_partition", "msg_offset", "ch", F.col("cnt").cast("long"))


def channel_count_window(spark: SparkSession, folder: str, size: int = 10, slide: int = 2,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Count window per channel: at every ``slide``-th record, the count of the channel's last
    ``size`` records."""
    raw = startup_raw(spark, folder)
    dec = _decoded_all(raw, fields=["ch"]).where(F.col("decoded")).select(*RECORD_ID, "kafka_ts", "ch")
    fired = count_window(dec, ["ch"], ARRIVAL_ORDER, _arrival_bucket(raw, rows_per_bucket),
                         size=size, slide=slide, dedupe_on=RECORD_ID)
    return fired.select("ch", F.col("ordinal").cast("long"), F.col("total").cast("long"))


def channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the per-channel count table: count of non-null channel values."""
    recs = decoded_records(startup_raw(spark, folder), fields=["ch"])
    return recs.groupBy("ch").agg(F.count("ch").alias("cnt"))


def channel_count_changelog(spark: SparkSession, folder: str,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Retract change log of the per-channel count table (counts of non-null values, so the
    null channel's table value stays 0)."""
    ranked = _channel_positions(startup_raw(spark, folder), rows_per_bucket, out="pos")
    counted = F.when(F.col("ch").isNull(), F.lit(0)).otherwise(F.col("pos"))
    before = F.when(F.col("ch").isNull(), F.lit(0)).otherwise(F.col("pos") - 1)
    log = retract_log(ranked.select("kafka_partition", "msg_offset", "ch", "pos"), "pos",
                      value_of=counted, previous_of=before)
    return log.select("kafka_partition", "msg_offset", "is_add", "ch", "cnt")


def channel_count_adds(spark: SparkSession, folder: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The add side of the change log: every successive count of each channel."""
    ranked = _channel_positions(startup_raw(spark, folder), rows_per_bucket, out="pos")
    counted = F.when(F.col("ch").isNull(), F.lit(0)).otherwise(F.col("pos")).cast("long")
    return ranked.select("kafka_partition", "msg_offset", "ch", counted.alias("cnt"))


# -- time windows ---------------------------------------------------------------------------

CHANNEL_TUMBLE_SQL_TEXT = """
SELECT ch,
       try_subtract(ts, pmod(ts, 10000)) AS window_start_ms,
       try_add(try_subtract(ts, pmod(ts, 10000)), 10000) AS window_end_ms,
       count(ch) AS cnt
FROM {table}
GROUP BY ch, try_subtract(ts, pmod(ts, 10000))
"""


def register_startup_table(spark: SparkSession, raw: DataFrame, name: str | None = None) -> str:
    """Registers the decoded records as a queryable table (a temp view); returns its name.
    ``ts`` is the event time in epoch ms. (The streaming form adds a watermarked ``rowtime``;
    see :func:`tallystream.streaming.jobs.channel_tumble_count_stream_sql`.)"""
    name = name or f"startup_log_{uuid.uuid4().hex[:10]}"
    decoded_records(raw).createOrReplaceTempView(name)
    return name


def channel_tumble_count_table(spark: SparkSession, folder: str, size_ms: int = 10_000) -> DataFrame:
    """Count of non-null channel values per channel in event-time tumbling windows, through
    the table (DataFrame) interface."""
    name = register_startup_table(spark, startup_raw(spark, folder))
    result = tumbling(spark.table(name), ["ch"], "ts", size_ms, [F.count("ch").alias("cnt")])
    spark.catalog.dropTempView(name)  # the result keeps its resolved plan
    return result


def channel_tumble_count_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same 10-second tumbling count, as an SQL text over the registered table."""
    name = register_startup_table(spark, startup_raw(spark, folder))
    result = spark.sql(CHANNEL_TUMBLE_SQL_TEXT.format(table=name))
    spark.catalog.dropTempView(name)  # the result keeps its resolved plan
    return result


def channel_processing_time_sliding(spark: SparkSession, folder: str, size_ms: int = 10_000,
                                    slide_ms: int = 3_000) -> DataFrame:
    """Records per channel in sliding windows on arrival time (``kafka_ts``)."""
    recs = decoded_records(startup_raw(spark, folder), extra=["kafka_ts"], fields=["ch"]) \
        .withColumn("arrival_ms", F.unix_millis("kafka_ts"))
    return sliding(recs, ["ch"], "arrival_ms", size_ms, slide_ms,
                   [F.count(F.lit(1)).alias("cnt")])


def startup_late_records(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 0,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Records that an event-time watermark (largest ``ts`` seen in arrival order, minus
    ``delay_ms``) would drop from the channel tumbling windows: their window had already
    fired when they arrived. Shows how much a live windowed count misses for a given delay."""
    raw = startup_raw(spark, folder)
    recs = decoded_records(raw, extra=["topic", "kafka_ts"], fields=["ch", "ts"]) \
        .select(*RECORD_ID, "kafka_ts", "ch", "ts")
    dropped = late_rows(recs, ARRIVAL_ORDER, _arrival_bucket(raw, rows_per_bucket), "ts",
                        size_ms=size_ms, delay_ms=delay_ms)
    return dropped.select("kafka_partition", "msg_offset", "ch", "ts", "watermark_ms", "window_end_ms")


def channel_window_completeness(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 0,
                                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per channel and event-time tumbling window: all records, the records a live count
    with a watermark ``delay_ms`` behind the largest event time would have dropped as late,
    and the share it would have counted. Guides the choice of a watermark delay.

    Both sides are per-window aggregates (partial aggregation first); they are joined on
    (channel, window) with the null channel matched as a group of its own.
    """
    raw = startup_raw(spark, folder)
    recs = decoded_records(raw, extra=["topic", "kafka_ts"], fields=["ch", "ts"])
    totals = tumbling(recs, ["ch"], "ts", size_ms, [F.count(F.lit(1)).alias("records")])
    late = late_rows(recs.select(*RECORD_ID, "kafka_ts", "ch", "ts"), ARRIVAL_ORDER,
                     _arrival_bucket(raw, rows_per_bucket), "ts", size_ms=size_ms, delay_ms=delay_ms)
    dropped = (late.groupBy(F.col("ch").alias("late_ch"),
                            F.try_subtract("window_end_ms", F.lit(size_ms).cast("long")).alias("late_start"))
               .agg(F.count(F.lit(1)).alias("dropped")))
    joined = totals.join(dropped, totals["ch"].eqNullSafe(dropped["late_ch"])
                         & totals["window_start_ms"].eqNullSafe(dropped["late_start"]), "left")
    dropped_cnt = F.coalesce(F.col("dropped"), F.lit(0)).cast("long")
    return joined.select("ch", "window_start_ms", "window_end_ms", F.col("records").cast("long"),
                         dropped_cnt.alias("dropped"),
                         (F.col("records") - dropped_cnt).cast("long").alias("live"),
                         ((F.col("records") - dropped_cnt) / F.col("records")).alias("live_share"))


def channel_daily_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per client-local day (``logDate`` as sent) and channel: start-ups and distinct devices
    (``mid``), the daily active devices of each channel. Records without a device are counted
    as start-ups only. The distinct count groups by (day, channel, device) first, so a hot
    channel spreads over its devices; no key needs one task."""
    recs = decoded_records(startup_raw(spark, folder), fields=["mid", "ch", "logDate"])
    per_device = recs.groupBy("logDate", "ch", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("logDate", "ch").agg(
        F.sum("n").cast("long").alias("startups"), F.count("mid").cast("long").alias("devices"))


# -- routes ---------------------------------------------------------------------------------

APPLE_CHANNEL = "appstore"
OTHER_ROUTE = "other"


def tag_routes(recs: DataFrame) -> DataFrame:
    """Route ``apple`` for channel appstore exactly, ``other`` for the rest (null included)."""
    return split_routes(recs, [("apple", F.col("ch") == F.lit(APPLE_CHANNEL))], OTHER_ROUTE)


def route_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every record tagged with its route: apple for channel appstore, other otherwise."""
    recs = decoded_records(startup_raw(spark, folder), fields=["ch"])
    return tag_routes(recs).select("kafka_partition", "msg_offset", "ch", "routes")


# Labels under which the route streams are printed: each route, and the merged channels.
ROUTE_LABELS = {"apple": "this is apple", "other": "this is other"}
MERGED_LABEL = "all"


def route_tap_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Printed lines of the route streams: each record, rendered as ``StartUpLog(...)``,
    under its route's label, and each channel of the merged stream under ``all``."""
    tagged = tag_routes(decoded_records(startup_raw(spark, folder)))
    labelled = {route: {"line": F.concat(F.lit(f"{label}> "), render_startup_log())}
                for route, label in ROUTE_LABELS.items()}
    merged = merge_routes(tagged, {route: {"line": F.concat(F.lit(f"{MERGED_LABEL}> "),
                                                            F.coalesce(F.col("ch"), F.lit("null")))}
                                   for route in ROUTE_LABELS})
    return merge_routes(tagged, labelled).unionByName(merged)


def route_select(spark: SparkSession, folder: str, route: str = "apple") -> DataFrame:
    """Full records of one route (``apple`` or ``other``)."""
    recs = tag_routes(decoded_records(startup_raw(spark, folder)))
    return select_route(recs, route).select(*RECORD_COLUMNS)


def route_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Records of channel appstore against all other channels: exactly two rows."""
    recs = tag_routes(decoded_records(startup_raw(spark, folder), fields=["ch"]))
    return _route_totals(recs, ["apple", OTHER_ROUTE])


def connect_route_channels(spark: SparkSession, folder: str) -> DataFrame:
    """The apple and other streams, each mapped to its channel text, merged into one (one
    pass over the records; nothing is matched or joined)."""
    tagged = tag_routes(decoded_records(startup_raw(spark, folder), fields=["ch"]))
    to_channel = {"kafka_partition": F.col("kafka_partition"), "msg_offset": F.col("msg_offset"),
                  "ch": F.col("ch")}
    return merge_routes(tagged, {"apple": to_channel, OTHER_ROUTE: to_channel})


def union_routes_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Apple and other streams merged and rendered as ``StartUpLog(...)`` text messages."""
    tagged = tag_routes(decoded_records(startup_raw(spark, folder)))
    rendered = {"kafka_partition": F.col("kafka_partition"), "msg_offset": F.col("msg_offset"),
                "value": render_startup_log()}
    return merge_routes(tagged, {"apple": rendered, OTHER_ROUTE: rendered})


def appstore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Device, user and event time of every record of channel appstore (append-only)."""
    recs = decoded_records(startup_raw(spark, folder), fields=["mid", "uid", "ch", "ts"])
    return recs.where(F.col("ch") == APPLE_CHANNEL).select("kafka_partition", "msg_offset", "mid", "uid", "ts")


# -- replay positions -----------------------------------------------------------------------

def resume_from_group_offsets(spark: SparkSession, folder: str, group_id: str = CONSUMER_GROUP,
                              topic: str = TOPIC) -> DataFrame:
    """Records the consumer group still has to read after a restart."""
    return pending_records(startup_raw(spark, folder), group_offsets(spark, folder),
                           group_id, topic)


def consumer_group_lag(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Per consumer group and partition: committed offset, log end offset and lag."""
    return consumer_lag(startup_raw(spark, folder), group_offsets(spark, folder), topic)


def catch_up_counts(raw: DataFrame, offsets: DataFrame, group_id: str = CONSUMER_GROUP,
                    topic: str = TOPIC) -> DataFrame:
    """Per topic partition, what a catch-up run of the group takes: where it starts, the records it
    reads, how many of them decode, and the offset to commit afterwards. Only record identities
    and the decode result are shuffled."""
    commits = current_commits(offsets, group_id, topic).select("kafka_partition", "committed_offset")
    log_end = (raw.where(F.col("topic") == topic).groupBy("kafka_partition")
               .agg((F.max("msg_offset") + 1).alias("log_end")))
    pending = _decoded_all(not_yet_read(raw, offsets, group_id, topic), fields=[])
    read = (distinct_records(pending.select(*RECORD_ID, "decoded")).groupBy("kafka_partition")
            .agg(F.count(F.lit(1)).alias("read"), F.count_if("decoded").alias("good")))
    start = F.coalesce("committed_offset", "log_end")
    read_cnt, decoded_cnt = (F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("read", "good"))
    return (log_end.join(commits, "kafka_partition", "left").join(read, "kafka_partition", "left")
            .select("kafka_partition", start.alias("start_offset"), read_cnt.alias("read_cnt"),
                    decoded_cnt.alias("decoded_cnt"), (read_cnt - decoded_cnt).alias("rejected_cnt"),
                    F.greatest(start, "log_end").alias("next_offset")))


def startup_catch_up_run(spark: SparkSession, folder: str) -> DataFrame:
    """What the start-up group's catch-up run reads, decodes, rejects and commits, by partition.
    :func:`tallystream.streaming.outputs.catch_up` does the run into stores."""
    return catch_up_counts(startup_raw(spark, folder), group_offsets(spark, folder))


# -- sink payloads --------------------------------------------------------------------------

def search_documents(raw: DataFrame, index: str = TOPIC) -> DataFrame:
    """Index payloads: every distinct record whose value is one JSON object, whole."""
    docs = distinct_records(raw.select(*RECORD_ID, "value").where(is_json_object_text(F.col("value"))))
    doc_id = F.concat_ws("-", "topic", F.col("kafka_partition").cast("string"),
                         F.col("msg_offset").cast("string"))
    return docs.select(F.lit(index).alias("index"), doc_id.alias("doc_id"),
                       strip_json_ws("value").alias("source"))


def startup_to_search_index(spark: SparkSession, folder: str, index: str = TOPIC) -> DataFrame:
    """Documents for the search index, with ids that make replays idempotent."""
    return search_documents(startup_raw(spark, folder), index)


def startup_to_sql_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows for the relational table: identity, then mid, uid, ch, area, ts."""
    recs = decoded_records(startup_raw(spark, folder), fields=["mid", "uid", "ch", "area", "ts"])
    return recs.select("kafka_partition", "msg_offset", "mid", "uid", "ch", "area", "ts")


def channel_totals_to_hash_store(spark: SparkSession, folder: str, hash_name: str = "channel_sum") -> DataFrame:
    """Hash payload: field = channel, value = its record count as text; null channel left out."""
    return channel_hash_fields(startup_raw(spark, folder), hash_name)


def channel_hash_fields(raw: DataFrame, hash_name: str = "channel_sum") -> DataFrame:
    """The hash payload of the distinct records in ``raw``."""
    recs = decoded_records(raw, fields=["ch"]).where(F.col("ch").isNotNull())
    totals = recs.groupBy("ch").agg(F.count(F.lit(1)).alias("cnt"))
    return totals.select(F.lit(hash_name).alias("hash"), F.col("ch").alias("field"),
                         F.col("cnt").cast("string").alias("value"))
