"""A quality classifier made of readable rules.

Shallow trees are grown on statistics of labelled texts. Every path from a root to a node becomes a rule,
such as "few words and many symbols". A logistic model with a lasso penalty weighs the rules and drops
most of them. What remains is one Spark expression over the statistics, so scoring runs without Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.shared import settle
from tallystream.sources.tables import read_table

#: Labelled documents that the classifier is fitted on at most: those with the smallest hashed ids.
SAMPLE_ROWS = 20_000
TREES, DEPTH, PENALTY, SEED = 12, 3, 0.001, 11


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a whole text in any language. A null or empty text gives zeros."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")
    marks = F.regexp_replace(text, r"[\p{Ll}\s]+", "")
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    return {
        "words": F.size(words).cast("double"),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
        "words_per_line": share(F.size(words), F.size(lines)),
        "word_length": share(F.length(text), F.size(words)),
        "capitals": share(F.length(F.regexp_replace(marks, r"[^\p{Lu}]+", "")), F.length(text)),
        "digits": share(F.length(F.regexp_replace(marks, "[^0-9]+", "")), F.length(text)),
        "stops": share(F.length(F.regexp_replace(marks, "[^.,]+", "")), F.size(words)),
        "symbols": share(F.length(F.regexp_replace(marks, r"[\p{L}\p{N}.,]+", "")), F.length(text)),
    }


#: (statistic, whether it must be above the limit, limit)
Condition = tuple[str, bool, float]


@dataclass
class RuleClassifier:
    """Weights of conjunctive rules; their sum is the log-odds of good quality."""

    intercept: float
    rules: dict[tuple[Condition, ...], float] = field(default_factory=dict)

    def score(self) -> Column:
        """The probability of good quality, from columns with the statistics."""
        odds = reduce(lambda total, rule: total + F.when(holds(rule[0]), rule[1]).otherwise(0.0), self.rules.items(), F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in rule))


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The conditions that lead to each node of the trees that Spark describes, without repeats."""
    rules, path = set(), []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        path = [(d, c) for d, c in path if d < len(indent)] + [(len(indent), (names[int(feature)], sign == ">", float(limit)))]
        rules.add(tuple(sorted({c for _, c in path})))
    return rules


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> RuleClassifier:
    """A classifier from the documents that ``labels`` marks 0 or 1, at most ``sample_rows`` of them.

    Null labels and ids are skipped. Without examples of both marks there are no rules, and every score is
    the share of 1, counting one more example of each.
    """
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    measured = texts.join(F.broadcast(marked), "id").select("id", "label", *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    names = measured.columns[2:]
    sample = settle(measured.orderBy("id", *names))
    seen = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("good")).first()
    if seen.good in (0, seen.n):
        return RuleClassifier(math.log((seen.good + 1) / (seen.n - seen.good + 1)))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, featureSubsetStrategy="0.5", seed=SEED).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    flags = sample.select("label", *[holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    flags = VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags).select("label", "features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(flags)
    weights = fitted.coefficients.toArray().tolist()
    return RuleClassifier(float(fitted.intercept), {r: w for r, w in zip(rules, weights) if w})


def score_quality(documents: DataFrame, classifier: RuleClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    A null text counts as empty; an empty text is scored like any other. Repeated rows and null ids each get a
    row. Other columns of the input, whatever their names, are ignored; an empty table gives an empty result.
    """
    measured = documents.select(F.col(id_col).alias("doc_id"), *[c.alias(n) for n, c in statistics(F.col(text_col)).items()])
    return measured.select("doc_id", classifier.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, classifier: RuleClassifier, text_col: str = "text") -> DataFrame:
    """The documents, all columns, that the classifier does not reject."""
    measured = documents.select(F.struct("*").alias("__row"), F.struct(*[c.alias(n) for n, c in statistics(F.col(text_col)).items()]).alias("__stats"))
    # The generator makes Spark measure each text once, not again for the filter.
    rows = measured.select("__row", F.inline(F.array("__stats")))
    return rows.where(classifier.score() >= 0.5).select("__row.*")


def is_held_out(doc_id: Column) -> Column:
    """A third of the ids, which no classifier is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, by a classifier that has not seen the held-out third."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    classifier = fit_quality(documents, labels.where(~is_held_out(F.col("doc_id"))))
    return score_quality(documents, classifier).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
