"""Start-up jobs on a few records made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from tallystream.plans import devices, startup

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
MESSAGES = [
    '{"mid":"a","ch":"appstore","logDate":"d1","ts":12000}',
    ' {"mid":"b","ch":"appstore","logDate":"d1","ts":31000} ',
    '{"mid":"a","ch":"appstore","logDate":"d1","ts":13000}',
    '{"mid":"a","logDate":"d2","ts":35000}',
    '{"mid":"c","ch":"x","logDate":"d2","ts":"soon"}',
    '{"ch":"x","logDate":"d2","ts":36000}{"ch":"y"}',
    None,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(0, n, "app_startup", T0 + dt.timedelta(seconds=n), None, value) for n, value in enumerate(MESSAGES)]
    path = tmp_path_factory.mktemp("by-hand")
    (spark.createDataFrame([*rows, rows[0]], startup.LANDED_SCHEMA).coalesce(1)
     .write.parquet(str(path / "startup_raw.parquet")))
    return str(path)


def results(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_search_documents_are_whole_objects(spark, folder):
    got = results(startup.startup_to_search_index(spark, folder))
    assert got == [("app_startup", f"app_startup-0-{n}", MESSAGES[n].strip()) for n in range(5)]


def test_connected_routes_keep_every_record(spark, folder):
    got = results(startup.connect_route_channels(spark, folder))
    assert got == [(0, 0, "appstore"), (0, 1, "appstore"), (0, 2, "appstore"), (0, 3, None)]


def test_completeness_counts_the_record_behind_the_watermark(spark, folder):
    got = results(startup.channel_window_completeness(spark, folder))
    assert got == [("appstore", 10000, 20000, 2, 1, 1, 0.5), ("appstore", 30000, 40000, 1, 0, 1, 1.0),
                   (None, 30000, 40000, 1, 0, 1, 1.0)]


def test_daily_devices_and_retention(spark, folder):
    assert results(startup.channel_daily_devices(spark, folder)) == [("d1", "appstore", 3, 2), ("d2", None, 1, 1)]
    assert results(devices.channel_retention(spark, folder)) == [
        ("d1", "appstore", "d1", 2, 2), ("d1", "appstore", "d2", 1, 2)]
