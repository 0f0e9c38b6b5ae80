"""Token files read back into the texts that they were made from."""

import os
from collections import Counter

import numpy as np

from tallystream.llm import token_shards


def test_the_permutation_is_one():
    places = np.concatenate([np.arange(50_000), token_shards.PLACES - 1 - np.arange(50_000)])
    found = token_shards.shuffled_places(places)
    assert len(np.unique(found)) == len(places) and found.min() >= 0 and found.max() < token_shards.PLACES
    assert abs(found[:50_000].mean() / token_shards.PLACES - 0.5) < 0.02
    assert (found != token_shards.shuffled_places(places, key=1)).mean() > 0.99


def test_round_trip(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY)
    texts = [None, "", "a", "Tab\tand\r\nlines\n\n", "ünï 漢字 🙂 <|endoftext|>", "x" * 5000, "many words " * 3000] + [f"text {i} " * (i % 40) for i in range(300)]
    rows = [(t, i, "", 0) for i, t in enumerate(texts)] + [("same", 1000, "", 0)] * 2 + [("no id", None, "", 0)]
    df = spark.createDataFrame(rows, "text string, doc_id long, record string, place int").repartition(3)
    path = str(tmp_path / "shards")
    token_shards.write_shards(df, path, vocabulary, tokens=64, shard_text_bytes=20_000)
    read = token_shards.read_shards(spark, path, tokens=64).orderBy("slot").collect()
    assert [r.slot for r in read] == list(range(len(read))) and len({r.shard for r in read}) > 2
    assert [r.shard for r in read] == sorted(r.shard for r in read)
    encoding, pieces = token_shards.load_encoding(vocabulary), Counter()
    want = Counter(t or "" for t, *_ in rows)
    # A sequence's neighbour before packing starts where it ended: follow each document through them.
    starts = {(r.doc_id, r.token_at): np.frombuffer(r.tokens, "<u2") for r in read}
    assert len(starts) == len(read)
    follow = {i: encoding.encode_ordinary(t or "") + [token_shards.END_OF_TEXT] for t, i, *_ in rows if i != 1000}
    for (doc, at), tokens in starts.items():
        if doc != 1000:
            n = min(len(follow[doc]) - at, 64)
            assert tokens[:n].tolist() == follow[doc][at:at + n]
    total = np.concatenate([np.frombuffer(r.tokens, "<u2") for r in read])
    made = Counter(total[total != token_shards.END_OF_TEXT].tolist())
    for text, n in want.items():
        pieces.update({k: n * v for k, v in Counter(encoding.encode_ordinary(text)).items()})
    assert made == pieces


def test_long_white_space_decodes_to_itself(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY)
    encoding, n = token_shards.load_encoding(vocabulary), 5_000_000
    texts = [" " * n, "\n" * n, " \n\t\u3000" * (n // 4) + "end", "a" + " " * 4095 + "b" + "\r\n" * 5000 + "c", "y" * 200_000, ""]
    for text in texts:
        assert encoding.decode(token_shards.encode(encoding, text).tolist()) == text
    found = token_shards.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    made = {r.doc_id for r in found.collect()}
    assert 2 in made


def test_empty_table(spark):
    assert token_shards.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
