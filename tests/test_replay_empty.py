"""Replays of empty tables give no rows."""

from tallystream.sources.lines import TEXT_LINE_SCHEMA
from tallystream.sources.topic import LANDED_SCHEMA
from tallystream.streaming import replay


def test_replays_of_empty_tables(spark, tmp_path):
    for name, schema in (("startup_raw", LANDED_SCHEMA), ("text_lines", TEXT_LINE_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert replay.channel_count_window_replay(spark, str(tmp_path)).collect() == []
    assert replay.running_word_count_replay(spark, str(tmp_path)).collect() == []
