"""Text files that Spark splits over tasks keep their line numbers."""

import os

from tallystream.sources.lines import numbered_lines, stream_text_blocks
from tallystream.streaming import jobs, running


def stream_into(spark, folder, tmp_path, writer):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        jobs.start(stream_text_blocks(spark, str(folder)), str(tmp_path / "ck"), foreach_batch=writer,
                   trigger={"availableNow": True}).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_of_split_files_are_numbered(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    texts = {"long.txt": "".join(f"{'é' * (i % 40)} {i}\r\n" + "\n" * (i % 3) for i in range(1500)), "one.txt": "x" * 5000 + "\nlast line open",
             "empty.txt": "", "feeds.txt": "\n" * 2500}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    found, blocks = [], []

    def keep(lines, batch_id):
        found.extend((os.path.basename(r.file_path), r.line_no, r.value) for r in lines.collect())

    def writer(batch, batch_id):
        blocks.append(batch.select("file_path", "block_start").distinct().count())
        numbered_lines(keep)(batch, batch_id)

    stream_into(spark, folder, tmp_path, writer)
    want = [(name, i + 1, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n")) if text]
    assert sorted(found) == sorted(want)
    assert sum(blocks) > 20


def test_running_word_counts_over_split_files(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_text("to be or not to be\n" * 300)
    stream_into(spark, folder, tmp_path, numbered_lines(running.word_counts(str(tmp_path / "out"), str(tmp_path / "totals"), 100)))
    rows = spark.read.parquet(str(tmp_path / "out")).where("word = 'be'").orderBy("line_no", "token_pos").collect()
    assert [r.running_cnt for r in rows] == list(range(1, 601))
    assert [r.line_no for r in rows] == [1 + i // 2 for i in range(600)]
