"""Text quality from a generalised additive model with pairwise interactions.

Each document is described by a few numbers (length, share of symbols, repeated
words, ...). The model holds one lookup table per number and one per chosen pair of
numbers; a score is the sum of the looked-up values. The tables are learned by
cyclic boosting: shallow trees on one number, or on one pair, are fitted in turn to
what the others leave unexplained, and each tree is added into its table. Every
table can be read or plotted to see why a document scored as it did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.labels import held_out, labelled_sample
from keyflow.llm.words import LETTERS, NOT_SPACE, hashed_words, text_slices
from keyflow.sources.logs import table_path

GOOD_FROM = 0.5

_BYTES = np.arange(256)
# Byte classes whose share of a text is one of its features.
SHARES = {
    "upper": (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    "digit": (_BYTES >= ord("0")) & (_BYTES <= ord("9")),
    "sentence": np.isin(_BYTES, [ord(c) for c in ".,;:?'\"-"]),
    "symbol": NOT_SPACE & ~LETTERS & ~np.isin(_BYTES, [ord(c) for c in ".,;:?'\"-"]),
    "line_end": _BYTES == ord("\n"),
}
FEATURES = ["log_bytes", "word_length", "distinct_words", "doubled_words", "commonest_word", *SHARES]


def text_profile(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text is all zeros."""
    texts = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    share = {name: np.diff(np.append(0, np.cumsum(inside[data]))[offsets]) / size for name, inside in SHARES.items()}
    words, _, owner = hashed_words(data, offsets, NOT_SPACE)
    count = np.maximum(np.bincount(owner, minlength=texts), 1)
    doubled = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=texts)
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[: len(words)])
    commonest = np.zeros(texts)
    np.maximum.at(commonest, owner[first], np.diff(np.append(first, len(words))))
    distinct = np.bincount(owner[first], minlength=texts)
    return np.column_stack([np.log1p(np.diff(offsets)), np.diff(offsets) / count, distinct / count, doubled / count,
                            commonest / count, *share.values()])


def profiles(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The feature rows of an Arrow text column, with the row that each run of them starts at."""
    for row, data, offsets in text_slices(column):
        yield row, text_profile(data, offsets)


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges of every feature, the intercept, and tables of single features and of pairs."""

    edges: list[np.ndarray]
    intercept: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row: one table addition per feature and pair."""
        bins = binned(features, self.edges)
        total = np.full(len(features), self.intercept)
        for j, table in enumerate(self.single):
            total += table[bins[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(edges)])


def _step(gradient: np.ndarray, hessian: np.ndarray, ridge: float) -> np.ndarray:
    return gradient / (hessian + ridge)


def _single_tree(g: np.ndarray, h: np.ndarray, ridge: float, leaves: int = 3) -> np.ndarray:
    """Values per bin of a tree that cuts one feature's bins into up to ``leaves`` runs, best cut first."""
    cuts = [0, len(g)]
    while len(cuts) <= leaves:
        gains = {}
        for a, b in zip(cuts, cuts[1:]):
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            all_g, all_h = g[a:b].sum(), h[a:b].sum()
            if b - a > 1:
                gain = (left_g * _step(left_g, left_h, ridge) + (all_g - left_g) * _step(all_g - left_g, all_h - left_h, ridge)
                        - all_g * _step(all_g, all_h, ridge))
                gains[a + 1 + int(gain.argmax())] = gain.max()
        if not gains or max(gains.values()) <= 1e-9:
            break
        cuts = sorted([*cuts, max(gains, key=gains.get)])
    values = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        values[a:b] = _step(g[a:b].sum(), h[a:b].sum(), ridge)
    return values


def _pair_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Values per pair of bins of a tree with one cut on each feature, and its gain over no tree."""
    def quarters(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        left, top, corner = low[:-1, -1:], low[-1:, :-1], low[:-1, :-1]
        return np.stack([corner, left - corner, top - corner, low[-1, -1] - left - top + corner])

    steps = _step(quarters(g), quarters(h), ridge)
    gain = (quarters(g) * steps).sum(0)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    values = np.zeros_like(g)
    values[: a + 1, : b + 1], values[: a + 1, b + 1 :], values[a + 1 :, : b + 1], values[a + 1 :, b + 1 :] = steps[:, a, b]
    return values, float(gain[a, b])


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6,
                 pair_rounds: int = 60, rate: float = 0.15, ridge: float = 1.0) -> AdditiveModel:
    """Learn the tables by cyclic boosting; the ``pairs`` whose trees explain most of the rest get a table."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    at = binned(features, edges)
    size = [len(e) + 1 for e in edges]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    intercept = float(np.log(share / (1 - share)))
    total = np.full(len(labels), intercept)
    single = [np.zeros(n) for n in size]

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(single):
            g, h = rest()
            tree = rate * _single_tree(np.bincount(at[:, j], g, size[j]), np.bincount(at[:, j], h, size[j]), ridge)
            table += tree
            total += tree[at[:, j]]

    def pair_tree(i: int, j: int) -> tuple[np.ndarray, float]:
        cell = at[:, i] * size[j] + at[:, j]
        g, h = (np.bincount(cell, x, size[i] * size[j]).reshape(size[i], size[j]) for x in rest())
        return _pair_tree(g, h, ridge)

    able = [(i, j) for i, j in combinations(range(len(size)), 2) if size[i] > 1 and size[j] > 1]
    chosen = sorted(able, key=lambda p: -pair_tree(*p)[1])[:pairs]
    tables = {p: np.zeros((size[p[0]], size[p[1]])) for p in chosen}
    for _ in range(pair_rounds):
        for (i, j), table in tables.items():
            tree = rate * pair_tree(i, j)[0]
            table += tree
            total += tree[at[:, i], at[:, j]]
    return AdditiveModel(edges, intercept, single, tables)


def described(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels of ``sample`` (``text``, ``label``), a bounded set of labelled documents.

    The texts are described on the executors; ten numbers and a label per document reach
    the driver.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in profiles(batch.column("text")):
                columns = {name: found[:, j] for j, name in enumerate(FEATURES)}
                yield pa.record_batch({**columns, "label": batch.column("label").slice(row, len(found))})

    schema = ", ".join(f"{name} double" for name in FEATURES) + f", label {sample.schema['label'].dataType.simpleString()}"
    known = sample.select("text", "label").mapInArrow(describe, schema).toPandas()
    return known[FEATURES].to_numpy(), known["label"].to_numpy()


def quality_model(sample: DataFrame) -> AdditiveModel:
    """Fit the model to ``sample`` (``text``, ``label`` 0 or 1); without rows every score is 0.5."""
    features, labels = described(sample)
    if not len(labels):
        return AdditiveModel([np.zeros(0)] * len(FEATURES), 0.0, [np.zeros(1)] * len(FEATURES), {})
    return fit_additive(features, labels.astype(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Probability from 0 to 1 that ``text`` is of good quality, as a column expression."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(found) for _, found in profiles(column))]))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str, sample_size: int = 12_000) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    The model learns ``labels.quality`` from at most ``sample_size`` documents that are
    not held out. ``predicted`` is 1 from a score of 0.5. Null texts are scored as empty
    ones; rows that repeat a document are scored each; other columns are not read.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = quality_model(labelled_sample(documents, labels, F.col("quality"), sample_size))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
