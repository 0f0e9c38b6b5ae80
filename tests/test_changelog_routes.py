"""Change logs, routes and late rows on small inputs built here."""

import json

from pyspark.sql import functions as F

from tallystream.functions.startup_log import decode_startup_log
from tallystream.operators.changelog import adds_only, retract_log
from tallystream.operators.lateness import late_rows
from tallystream.operators.ordered import floor_bucket, running_count
from tallystream.operators.routing import route_totals, select_route, split_routes

# Start-up records made up for the test.
RECORDS = [
    {"mid": "m1", "uid": "u1", "appid": "app", "area": "north", "os": "ios", "ch": "appstore",
     "logType": "startup", "vs": "1.0", "logDate": "1970-01-01", "logHour": "00",
     "logHourMinute": "00:00", "ts": 1000},
    {"mid": "m2", "uid": "u2", "area": "south", "ch": "web", "ts": 2000},
    {"mid": "m3", "uid": "u3", "area": "north", "ch": "appstore", "ts": 9999},
    {"mid": "m1", "uid": "u1", "area": "north", "ch": "appstore", "ts": 10000},
    {"mid": "m4", "uid": "u4", "area": "east", "ch": "AppStore", "ts": 12000},
]


def records(spark):
    df = spark.createDataFrame([(i + 1, json.dumps(r)) for i, r in enumerate(RECORDS)], "seq long, value string")
    return decode_startup_log(df, keep=["seq"]).where("decoded")


def test_running_count_and_retract_log(spark):
    ranked = running_count(records(spark), ["ch"], ["seq"], floor_bucket(F.col("seq"), 2), out="pos")
    assert sorted((r["seq"], r["ch"], r["pos"]) for r in ranked.collect()) == [
        (1, "appstore", 1), (2, "web", 1), (3, "appstore", 2), (4, "appstore", 3), (5, "AppStore", 1)]
    log = retract_log(ranked.select("seq", "ch", "pos"), "pos")
    assert sorted((r["seq"], not r["is_add"], r["ch"], r["cnt"]) for r in log.collect()) == [
        (1, False, "appstore", 1), (2, False, "web", 1), (3, False, "appstore", 2), (3, True, "appstore", 1),
        (4, False, "appstore", 3), (4, True, "appstore", 2), (5, False, "AppStore", 1)]
    assert adds_only(log).count() == 5


def test_routes(spark):
    tagged = split_routes(records(spark), [("apple", F.col("ch") == "appstore")], "other")
    totals = {r["route"]: r["cnt"] for r in route_totals(tagged, ["apple", "other"]).collect()}
    assert totals == {"apple": 3, "other": 2}
    assert select_route(tagged, "apple").count() == 3
    nothing = tagged.where("false")
    assert {r["route"]: r["cnt"] for r in route_totals(nothing, ["apple", "other"]).collect()} == \
        {"apple": 0, "other": 0}


def test_null_channel_routes_to_other(spark):
    df = spark.createDataFrame([(1, None), (2, "appstore")], "seq long, ch string")
    tagged = split_routes(df, [("apple", F.col("ch") == "appstore")], "other")
    assert {r["seq"]: r["routes"] for r in tagged.collect()} == {1: ["other"], 2: ["apple"]}


def test_late_rows(spark):
    rows = [(1, "k", 1000), (2, "k", 7000), (3, "k", 2000), (4, "k", 3000), (5, "k", 6000), (6, "k", 12000),
            (7, "j", 9999), (8, "j", 4999)]
    df = spark.createDataFrame(rows, "line_id long, key string, ts long")
    out = late_rows(df, ["line_id"], floor_bucket(F.col("line_id"), 2), "ts", 5000)
    assert sorted((r["line_id"], r["watermark_ms"], r["window_end_ms"]) for r in out.collect()) == [
        (3, 7000, 5000), (4, 7000, 5000), (7, 12000, 10000), (8, 12000, 5000)]


def test_merge_routes_equals_selections_merged(spark):
    from tallystream.operators.routing import connect_map, merge_routes

    df = spark.createDataFrame([(1, "appstore"), (2, "web"), (3, None), (4, "both")], "seq long, ch string")
    tagged = split_routes(df, [("apple", F.col("ch") == "appstore"), ("web", F.col("ch").isin("web", "both")),
                               ("other", F.col("ch") == "both")], "other")
    one_pass = merge_routes(tagged, {"apple": {"seq": F.col("seq"), "tag": F.lit("A")},
                                     "other": {"seq": F.col("seq"), "tag": F.lit("O")}})
    separate = connect_map(select_route(tagged, "apple"), select_route(tagged, "other"),
                           lambda d: d.select("seq", F.lit("A").alias("tag")),
                           lambda d: d.select("seq", F.lit("O").alias("tag")))
    assert sorted(tuple(r) for r in one_pass.collect()) == sorted(tuple(r) for r in separate.collect()) == [
        (1, "A"), (3, "O"), (4, "O")]


def test_route_tap_lines(spark, data_root):
    import os

    from tallystream.plans import startup

    folder = os.path.join(data_root, "sf0.001")
    lines = [r["line"] for r in startup.route_tap_lines(spark, folder).collect()]
    records = startup.decode_startup_messages(spark, folder).count()
    apple = startup.appstore_records(spark, folder).count()
    assert sum(line.startswith("this is apple> StartUpLog(") for line in lines) == apple
    assert sum(line.startswith("this is other> StartUpLog(") for line in lines) == records - apple
    assert sum(line.startswith("all> ") for line in lines) == records
