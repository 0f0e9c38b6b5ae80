"""The quality classifier on made-up good and bad texts, scored on texts that it has not seen."""

import random

from pyspark.sql import functions as F

from tallystream.llm import quality


def made_text(rng, good):
    words = ["".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(30, 90))]
    if good:
        return " ".join(words).capitalize() + "."
    return " ".join(w + "!!#" for w in words) if rng.random() < 0.5 else " ".join(words[:2] * 30)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i, made_text(rng, i % 4 != 0), int(i % 4 != 0)) for i in range(900)]
    texts = spark.createDataFrame([(i, t, 0, "x") for i, t, _ in rows], "doc_id long, text string, words int, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5000, None)], "doc_id long, quality int")
    held_out = quality.is_held_out(F.col("doc_id"))
    model = quality.fit_quality(texts, labels.where(~held_out), sample_rows=400)
    assert model.rules
    scored = quality.score_quality(texts, model).where(held_out).join(labels, "doc_id").collect()
    assert len(scored) > 200 and sum(r.predicted == r.quality for r in scored) >= 0.98 * len(scored)
    odd = spark.createDataFrame([(None, None, 0, ""), (1, "", 0, ""), (1, "", 0, ""), (2, "word " * 50_000, 0, "")], texts.schema)
    got = quality.score_quality(odd, model).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    kept = quality.keep_good(texts, model)
    assert kept.columns == texts.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality.score_quality(texts, model).where("predicted = 1").collect()}


def test_without_examples(spark):
    texts = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    for marks, score in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = quality.fit_quality(texts, spark.createDataFrame(marks, "doc_id long, quality int"))
        assert {round(r.score, 6) for r in quality.score_quality(texts, model).collect()} == {score}
    assert quality.score_quality(texts.limit(0), model).count() == 0
