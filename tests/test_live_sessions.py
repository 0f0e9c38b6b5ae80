"""Live sessions against a row-by-row run over made-up socket lines."""

import datetime as dt
import random

import pytest

from tallystream.streaming import replay

GAP = 5_000
RECEIVED = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def row_by_row(rows):
    """Sessions as (key, start, end, first time, count), and the number of dropped rows."""
    running, closed, dropped, watermark = [], [], 0, None
    for _, key, ts in sorted(rows):
        touched = [s for s in running if s["key"] == key and ts <= s["hi"] + GAP and ts + GAP >= s["lo"]]
        if touched or watermark is None or ts + GAP - 1 > watermark:
            running = [s for s in running if s not in touched]
            first = min([(s["first"]) for s in touched], default=(_, ts))
            running.append({"key": key, "lo": min([ts, *(s["lo"] for s in touched)]), "hi": max([ts, *(s["hi"] for s in touched)]),
                            "first": first, "n": 1 + sum(s["n"] for s in touched)})
        else:
            dropped += 1
        watermark = ts if watermark is None else max(watermark, ts)
        closed += [s for s in running if s["hi"] + GAP - 1 <= watermark]
        running = [s for s in running if s["hi"] + GAP - 1 > watermark]
    return sorted((s["key"], s["lo"], s["hi"] + GAP, s["first"][1], s["n"]) for s in closed + running), dropped


def made_rows(seed):
    rng, now, rows = random.Random(seed), 0, []
    for i in range(400):
        now += rng.choice((0, 1, 300, 900, 2_000, 5_001 if seed % 2 else 700))
        late = rng.choice((0, 0, 0, 1, 4_998, 4_999, 5_000, 5_001, 9_000, 14_000, 30_000))
        rows.append((i, rng.choice("aaaaabc"), now - late))
    return rows


@pytest.mark.parametrize("seed, steps, rows_per_bucket", [(1, 1, 20), (2, 3, 2_000_000), (3, 2, 50)])
def test_live_run_matches_row_by_row(spark, tmp_path, seed, steps, rows_per_bucket):
    rows = made_rows(seed)
    lines = [(i, RECEIVED, f"{key} {ts}") for i, key, ts in rows] + [(1000, RECEIVED, "no time"), (1001, RECEIVED, "")]
    spark.createDataFrame(lines, "line_id long, received_at timestamp, value string").write.parquet(str(tmp_path / "keyed_lines.parquet"))
    got = [tuple(r) for r in replay.keyed_session_sum_live(spark, str(tmp_path), steps=steps, rows_per_bucket=rows_per_bucket).collect()]
    want, dropped = row_by_row(rows)
    assert sorted(r[1:] for r in got if r[0] == "live") == want
    assert dropped > 20 and sum(r[-1] for r in got if r[0] == "live") + dropped == len(rows)
    assert sum(r[-1] for r in got if r[0] == "batch") == len(rows)


def test_extreme_times_and_no_lines(spark, tmp_path):
    schema = "line_id long, received_at timestamp, value string"
    lines = [(i, RECEIVED, f"k {ts}") for i, ts in enumerate((5, -(2 ** 63), 2 ** 63 - 1, 7))]
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "some" / "keyed_lines.parquet"))
    live = replay.keyed_session_sum_live(spark, str(tmp_path / "some")).where("mode = 'live'").collect()
    assert sorted((r.window_start_ms, r.cnt) for r in live) == [(5, 1), (2 ** 63 - 1, 1)]
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "keyed_lines.parquet"))
    assert replay.keyed_session_sum_live(spark, str(tmp_path / "none")).collect() == []
