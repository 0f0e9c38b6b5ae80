"""Every job equals its reference SQL (run by DuckDB) on the landed tables, as multisets,
with the same column names."""

import functools
import os

import pytest

from frames import column_names, diff_rows, duck_connection, duck_rows, spark_rows
from tallystream.plans import (device_history, devices, devices_sql, keyed, keyed_sql, startup, startup_sql, topic_care, topic_care_sql,
                               words, words_sql)
from tallystream.streaming import replay

JOBS = [
    (startup.decode_startup_messages, startup_sql.DECODED_STARTUP_RECORDS_SQL),
    (startup.startup_rejects, startup_sql.REJECTED_STARTUP_RECORDS_SQL),
    (startup.land_startup_topic, startup_sql.LANDED_TOPIC_RECORDS_SQL),
    (startup.channel_count_window, startup_sql.CHANNEL_COUNT_WINDOW_SQL),
    (startup.channel_running_count, startup_sql.CHANNEL_RUNNING_COUNT_SQL),
    (startup.channel_running_reduce, startup_sql.CHANNEL_RUNNING_COUNT_SQL),
    (startup.channel_totals, startup_sql.CHANNEL_TOTALS_SQL),
    (startup.channel_count_changelog, startup_sql.CHANNEL_COUNT_CHANGELOG_SQL),
    (startup.channel_count_adds, startup_sql.CHANNEL_COUNT_ADDS_SQL),
    (startup.channel_tumble_count_table, startup_sql.CHANNEL_TUMBLE_COUNT_SQL),
    (startup.channel_tumble_count_sql, startup_sql.CHANNEL_TUMBLE_COUNT_SQL),
    (startup.channel_processing_time_sliding, startup_sql.CHANNEL_ARRIVAL_SLIDING_COUNT_SQL),
    (startup.route_split, startup_sql.ROUTE_SPLIT_SQL),
    (startup.route_select, startup_sql.APPLE_ROUTE_RECORDS_SQL),
    (startup.route_totals, startup_sql.ROUTE_TOTALS_SQL),
    (startup.connect_route_channels, startup_sql.CONNECTED_ROUTE_CHANNELS_SQL),
    (startup.appstore_records, startup_sql.APPSTORE_RECORDS_SQL),
    (startup.resume_from_group_offsets, startup_sql.PENDING_GROUP_RECORDS_SQL),
    (startup.consumer_group_lag, startup_sql.CONSUMER_GROUP_LAG_SQL),
    (startup.startup_to_search_index, startup_sql.SEARCH_INDEX_DOCUMENTS_SQL),
    (startup.startup_to_sql_table, startup_sql.SQL_TABLE_ROWS_SQL),
    (startup.channel_totals_to_hash_store, startup_sql.CHANNEL_HASH_FIELDS_SQL),
    (startup.union_routes_to_topic, startup_sql.RENDERED_STARTUP_MESSAGES_SQL),
    (words.word_count_csv, words_sql.WORD_COUNTS_SQL),
    (words.running_word_count, words_sql.RUNNING_WORD_COUNTS_SQL),
    (words.tokenize_lines, words_sql.LINE_TOKENS_SQL),
    (keyed.decode_keyed_lines, keyed_sql.DECODED_KEYED_LINES_SQL),
    (keyed.keyed_session_sum, keyed_sql.KEYED_SESSION_COUNTS_SQL),
    (keyed.keyed_tumbling_sum, keyed_sql.KEYED_TUMBLING_COUNTS_SQL),
    (keyed.keyed_sliding_sum, keyed_sql.KEYED_SLIDING_COUNTS_SQL),
    (keyed.detail_tap_lines, keyed_sql.DETAIL_TAP_LINES_SQL),
    (keyed.late_rows_dropped, keyed_sql.LATE_DROPPED_LINES_SQL),
    (keyed.keyed_line_rejects, keyed_sql.REJECTED_KEYED_LINES_SQL),
    (startup.startup_late_records, startup_sql.LATE_STARTUP_RECORDS_SQL),
    (startup.channel_window_completeness, startup_sql.CHANNEL_WINDOW_COMPLETENESS_SQL),
    (startup.channel_daily_devices, startup_sql.CHANNEL_DAILY_DEVICES_SQL),
    (startup.startup_catch_up_run, startup_sql.CATCH_UP_COUNTS_SQL),
    (devices.daily_first_startups, devices_sql.FIRST_STARTUP_OF_DEVICE_AND_DAY_SQL),
    (devices.device_latest_startup, devices_sql.LATEST_STARTUP_OF_DEVICE_SQL),
    (devices.channel_retention, devices_sql.CHANNEL_RETENTION_SQL),
    (device_history.device_history, devices_sql.DEVICE_HISTORY_SQL),
    (topic_care.landed_topic_audit, topic_care_sql.TOPIC_FINDINGS_SQL),
    (topic_care.startup_daily_archive, topic_care_sql.STARTUP_RECORDS_BY_DAY_SQL),
    (words.landed_file_copies, words_sql.FIRST_FILE_OF_SAME_CONTENT_SQL),
    (replay.channel_count_window_replay, startup_sql.CHANNEL_COUNT_WINDOW_SQL),
    (replay.channel_window_corrections, startup_sql.CHANNEL_WINDOW_REVISIONS_SQL),
    (replay.running_word_count_replay, words_sql.RUNNING_WORD_COUNTS_SQL),
]

# Jobs whose order-dependent work is cut into buckets; run again with tiny buckets so rows
# cross many bucket boundaries.
BUCKETED = [
    (startup.channel_count_window, startup_sql.CHANNEL_COUNT_WINDOW_SQL),
    (startup.channel_running_reduce, startup_sql.CHANNEL_RUNNING_COUNT_SQL),
    (startup.channel_count_changelog, startup_sql.CHANNEL_COUNT_CHANGELOG_SQL),
    (words.running_word_count, words_sql.RUNNING_WORD_COUNTS_SQL),
    (device_history.device_history, devices_sql.DEVICE_HISTORY_SQL),
    (topic_care.landed_topic_audit, topic_care_sql.TOPIC_FINDINGS_SQL),
    (replay.channel_count_window_replay, startup_sql.CHANNEL_COUNT_WINDOW_SQL),
    (replay.channel_window_corrections, startup_sql.CHANNEL_WINDOW_REVISIONS_SQL),
    (replay.running_word_count_replay, words_sql.RUNNING_WORD_COUNTS_SQL),
    (keyed.keyed_session_sum, keyed_sql.KEYED_SESSION_COUNTS_SQL),
    (keyed.late_rows_dropped, keyed_sql.LATE_DROPPED_LINES_SQL),
    (startup.startup_late_records, startup_sql.LATE_STARTUP_RECORDS_SQL),
    (startup.channel_window_completeness, startup_sql.CHANNEL_WINDOW_COMPLETENESS_SQL),
]


@functools.lru_cache(maxsize=None)
def connection(folder):
    return duck_connection(folder)


def check(spark, folder, job, sql):
    con = connection(folder)
    df = job(spark, folder)
    assert df.columns == column_names(con, sql)
    problem = diff_rows(spark_rows(df), duck_rows(con, sql))
    assert not problem, problem


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, sample, job, sql):
    check(spark, os.path.join(data_root, sample), job, sql)


def test_corrections_do_not_depend_on_where_batches_end(spark, data_root):
    for steps in (1, 5):
        check(spark, os.path.join(data_root, "odd"), functools.partial(replay.channel_window_corrections, steps=steps), startup_sql.CHANNEL_WINDOW_REVISIONS_SQL)


@pytest.mark.parametrize("job,sql", BUCKETED, ids=[j.__name__ for j, _ in BUCKETED])
def test_job_matches_reference_sql_with_small_buckets(spark, data_root, job, sql):
    check(spark, os.path.join(data_root, "sf0.001"), functools.partial(job, rows_per_bucket=5), sql)
