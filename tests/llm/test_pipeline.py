"""The corpus pipeline over a small table, stage by stage."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, folder).collect()
        assert rows and set(rows[0].asDict()) == set(columns) and {r.doc_id for r in rows} <= ids
        docs = spark.createDataFrame(rows, docs.schema)
        sizes.append(len(rows))
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3]
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_rows_with_nulls(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "a", 0), (2, "a few plain words here", "en", None, 22)], schema)
    kept = corpus_pipeline.keep_one_near_duplicate(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {1, 2}
    assert [r.doc_id for r in corpus_pipeline.mix_to_weights(spark, kept, "").collect()].count(2) >= 1


def test_every_stage_takes_empty_tables_and_clashing_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(40)
    more = ["id", "label", "words", "bits", "hit", "item", "turn", "place", "start", "digest", "doc", "body", "score", "component_id"]
    clashing = docs.withColumns({name: F.lit("x") for name in more})
    nulls = docs.limit(3).select(*[F.lit(None).cast(kind).alias(name) for name, kind in docs.dtypes])
    for table, least in ((clashing, 1), (docs.limit(0), 0), (nulls, 0)):
        table = spark.createDataFrame(table.collect(), table.schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, table, folder)
            assert found.columns == table.columns and found.count() >= least, name
        assert corpus_pipeline.write_tokens(spark, table, folder).count() >= least
