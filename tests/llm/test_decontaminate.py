"""Benchmark passages against a plain search for every window."""

import random
import re

from tallystream.llm import decontaminate

SCHEMA = "doc_id long, text string, item string, words int, digest int"


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(texts, items, size=10):
    found = []
    for text in texts:
        words, hit, names = plain_words(text), set(), set()
        for name, item in items:
            item = plain_words(item)
            n = min(size, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            at = [i for i in range(len(words) - n + 1) if n and tuple(words[i:i + n]) in windows]
            hit.update(j for i in at for j in range(i, i + n))
            names.update([str(name)] if at and name is not None else [])
        found.append((len(words), len(hit), sorted(names), bool(hit)))
    return found


def test_every_shared_window_is_found(spark, rows_of):
    rng = random.Random(9)
    word = lambda: rng.choice(["the", "of", "to", "é", "a1", "Ö", "cat", "dog", "ran", "sat"])
    items = [(i, " ".join(word() for _ in range(rng.choice((11, 12, 14, 30))))) for i in range(25)]
    items += [(100, "Only, THREE words!"), (101, "zebra"), (102, "..."), (103, None), (None, "nobody knows this"), (104, "ten words stand here and not one more than ten"), (105, "only three words")]
    texts = [None, "", "?!", "zebra", "A Zebra: zebra", "only-three_words only", "nobody knows this", "Ten words stand here, and not one more than ten.", "ten words stand here and not one more than"]
    for _ in range(150):
        text = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            words = plain_words(rng.choice(items)[1])
            start = rng.randrange(len(words) + 1)
            at = rng.randrange(len(text) + 1)
            text[at:at] = words[start:start + rng.randint(8, 16)]
        texts.append(rng.choice((" ", ", ")).join(text))
    texts.append("long " * 30_000 + texts[-1])
    documents = spark.createDataFrame([(i, t, "", 0, 0) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, length int")
    got = rows_of(decontaminate.find_contamination(documents, benchmark))
    assert got == sorted(((i, *row) for i, row in enumerate(plain_search(texts, items))), key=repr)
    assert 20 < sum(r[-1] for r in got) < len(got) - 20


def test_repeated_rows_null_ids_and_empty_tables(spark, rows_of):
    benchmark = spark.createDataFrame([(1, "some item text")], "item_id long, text string")
    rows = [(None, "has some item text", "", 0, 0)] * 3 + [(5, "clean", "", 0, 0)] * 2 + [(5, "other", "", 0, 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    want = [(5, 1, 0, [], False)] * 3 + [(None, 4, 3, ["1"], True)] * 3
    assert rows_of(decontaminate.find_contamination(documents, benchmark)) == want
    assert rows_of(decontaminate.drop_contaminated(documents, benchmark)) == sorted(rows[3:], key=repr)
    assert rows_of(decontaminate.find_contamination(documents.limit(0), benchmark)) == []
    assert not any(r.contaminated for r in decontaminate.find_contamination(documents, benchmark.limit(0)).collect())
