"""Run a job by name and write its result.

    python -m tallystream JOB --input FOLDER --output PATH [--format parquet|csv|json]
    python -m tallystream --list

``FOLDER`` holds the landed tables as ``<table>.parquet``. The result is written to ``PATH``
(refusing an existing path). Under spark-submit the cluster's master and settings apply.
"""

from __future__ import annotations

import argparse
import sys

from .plans import device_history, devices, keyed, startup, topic_care, words
from .streaming import replay

JOBS = {
    "decode_startup_messages": startup.decode_startup_messages,
    "startup_rejects": startup.startup_rejects,
    "land_startup_topic": startup.land_startup_topic,
    "channel_count_window": startup.channel_count_window,
    "channel_running_count": startup.channel_running_count,
    "channel_running_reduce": startup.channel_running_reduce,
    "channel_totals": startup.channel_totals,
    "channel_count_changelog": startup.channel_count_changelog,
    "channel_count_adds": startup.channel_count_adds,
    "channel_tumble_count_table": startup.channel_tumble_count_table,
    "channel_tumble_count_sql": startup.channel_tumble_count_sql,
    "channel_processing_time_sliding": startup.channel_processing_time_sliding,
    "route_split": startup.route_split,
    "route_select": startup.route_select,
    "route_totals": startup.route_totals,
    "connect_route_channels": startup.connect_route_channels,
    "appstore_records": startup.appstore_records,
    "startup_late_records": startup.startup_late_records,
    "channel_window_completeness": startup.channel_window_completeness,
    "channel_daily_devices": startup.channel_daily_devices,
    "resume_from_group_offsets": startup.resume_from_group_offsets,
    "consumer_group_lag": startup.consumer_group_lag,
    "startup_to_search_index": startup.startup_to_search_index,
    "startup_to_sql_table": startup.startup_to_sql_table,
    "channel_totals_to_hash_store": startup.channel_totals_to_hash_store,
    "union_routes_to_topic": startup.union_routes_to_topic,
    "word_count_csv": words.word_count_csv,
    "running_word_count": words.running_word_count,
    "tokenize_lines": words.tokenize_lines,
    "decode_keyed_lines": keyed.decode_keyed_lines,
    "keyed_line_rejects": keyed.keyed_line_rejects,
    "detail_tap_lines": keyed.detail_tap_lines,
    "keyed_tumbling_sum": keyed.keyed_tumbling_sum,
    "keyed_sliding_sum": keyed.keyed_sliding_sum,
    "keyed_session_sum": keyed.keyed_session_sum,
    "late_rows_dropped": keyed.late_rows_dropped,
    "startup_catch_up_run": startup.startup_catch_up_run,
    "daily_first_startups": devices.daily_first_startups,
    "device_latest_startup": devices.device_latest_startup,
    "channel_retention": devices.channel_retention,
    "device_history": device_history.device_history,
    "linked_devices": device_history.linked_devices,
    "landed_topic_audit": topic_care.landed_topic_audit,
    "startup_daily_archive": topic_care.startup_daily_archive,
    "landed_file_copies": words.landed_file_copies,
    "channel_count_window_replay": replay.channel_count_window_replay,
    "channel_window_corrections": replay.channel_window_corrections,
    "running_word_count_replay": replay.running_word_count_replay,
    "keyed_session_sum_live": replay.keyed_session_sum_live,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallystream", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--input", help="folder of landed tables")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not (args.input and args.output):
        parser.error("a job needs --input and --output")

    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from .session import build_session
    from .sinks.files import write_csv

    spark = build_session(master=args.master, app_name=f"tallystream-{args.job}")
    result = JOBS[args.job](spark, args.input)
    if args.format == "csv":
        # CSV holds only flat values: nested columns (token lists, routes) go out as JSON text.
        flat = [F.to_json(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
                for f in result.schema.fields]
        write_csv(result.select(*flat), args.output)
    else:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
