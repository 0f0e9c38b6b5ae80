"""Secrets in texts: assigned credentials, access keys, hex strings, and random-looking strings.

Fixed forms are found by pattern. Other secrets are told from ordinary identifiers by two Markov models of
their characters, one of random strings and one of identifiers: a string is reported if it is much
likelier under the first. Both models are counted by Spark from labelled samples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.shared import texts
from tallystream.llm.spans import Span, covers, span_table
from tallystream.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed. The first three are counted.
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED, MIN_RANDOM = 12, 16
#: How much likelier, as a logarithm, a string must be as a random one to be reported.
MIN_LOG_RATIO = 12.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_CODE = np.full(128, 64, np.int64)
_CODE[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)] = np.arange(64)
#: Letters, digits, + and /, any other character; the last state stands before a string.
_STATES = 66
_CODE[ord("\n")] = _STATES - 1


def base_secrets(text: str) -> list[Span]:
    """Spans of the fixed forms, by start, then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _steps(values: list[str]) -> np.ndarray:
    """The place of each character of the strings in a transition table, given the one before."""
    codes = _CODE[np.frombuffer("\n".join(["", *values]).encode("ascii", "replace"), np.uint8)]
    return (codes[:-1] * _STATES + codes[1:])[codes[1:] < _STATES - 1]


@dataclass
class RandomStrings:
    """Logarithms of how much likelier each character is in a random string than in an identifier."""

    log_ratio: np.ndarray

    def score(self, value: str) -> float:
        return float(self.log_ratio[_steps([value])].sum())


def fit_random_strings(samples: DataFrame) -> RandomStrings:
    """Both models from ``samples``: ``value`` and ``secret``, true for random strings. All samples count;
    Spark adds up the transitions, and at most one number for each pair of characters reaches the driver.
    Null values and labels are skipped. Transitions that no sample has count as seen once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (False, True):
                total = np.bincount(_steps(list(texts(batch.column(0).filter(pc.equal(batch.column(1), label))))), minlength=_STATES ** 2)
                at = np.nonzero(total)[0]
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.bool_()), pa.array(at), pa.array(total[at])],
                                                 ["secret", "step", "n"])

    counts = (samples.select("value", "secret").where("length(value) > 0 AND secret IS NOT NULL")
              .mapInArrow(count, "secret boolean, step long, n long").groupBy("secret", "step").agg(F.sum("n").alias("n")))
    tables = np.ones((2, _STATES, _STATES))
    for row in counts.collect():
        tables[int(row.secret)].flat[row.step] += row.n
    chance = np.log(tables / tables.sum(axis=2, keepdims=True))
    return RandomStrings((chance[1] - chance[0]).ravel())


def labelled_strings(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples from the documents themselves: ``value`` and ``secret``. What the fixed forms hold is secret;
    other strings of 12 or more letters and digits are ordinary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, secret = [], []
            for text in texts(batch.column(0)):
                covered = covers(base_secrets(text))
                for found in _STRING.finditer(text):
                    values.append(found[0])
                    secret.append(covered(*found.span()))
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(secret, pa.bool_())], ["value", "secret"])

    return documents.select(text_col).mapInArrow(run, "value string, secret boolean")


def secrets(documents: DataFrame, model: RandomStrings, id_col: str = "doc_id", text_col: str = "text",
            min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """One row per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` of those spans and
    ``spans``, which also has the random-looking strings outside them.

    A null text counts as empty and has no spans. Repeated rows and null ids each get a row. Other columns
    of the input, whatever their names, are ignored; an empty table gives an empty result.
    """

    def find(text: str) -> tuple[list[Span], list[Span]]:
        base = base_secrets(text)
        covered = covers(base)
        more = [("random", *m.span()) for m in _STRING.finditer(text)
                if len(m[0]) >= MIN_RANDOM and not covered(*m.span())
                and model.score(m[0]) >= min_log_ratio]
        return base, sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))

    return span_table(documents, id_col, text_col, KINDS[:3], find)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole ``documents`` table, with models from its own strings."""
    documents = read_table(spark, folder, "documents")
    return secrets(documents, fit_random_strings(labelled_strings(documents)))
