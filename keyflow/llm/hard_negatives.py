"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

All rows are indexed in a tree of split points (Brin, "Near Neighbor Search in Large
Metric Spaces", VLDB 1995). At every node a row goes to its nearest split point, and
every split point keeps the range of its distances to the rows under each sibling. A
search for scores within a window is a search for distances within a ring around the
query. Where the ring can't meet the range that some split point keeps for a subtree, no
row there can score within the window, and the subtree is passed over. What is left is
compared exactly, so the result is the same as that of comparing everything.

The split points come from a bounded sample, the ranges from all rows. Leaves are cut
into cells of about equal size, and queries into chunks, so neither a leaf that holds a
third of all rows nor a large query set lands in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.embeddings import vectors_of
from keyflow.llm.words import mixed
from keyflow.session import written_once

SPLIT_POINTS = 5
SAMPLE_ROWS = 20_000
CELL_ROWS = 4096
CHUNK_QUERIES = 8192
_QUERY = "anchor_id long, label long, embedding array<double>, positives array<long>, scores array<double>"
_FOUND = "anchor_id long, positive_id long, positive_score double, vec_id long, score double"
_FOUND_SCHEMA = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.float64()),
                           ("vec_id", pa.int64()), ("score", pa.float64())])


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every point."""
    return np.stack([np.sqrt(((rows - p) ** 2).sum(1)) for p in points], 1)


class SplitTree:
    """Split points by node, with the ranges of their distances to the rows under each sibling.

    ``children`` holds a node's number, or -1 minus a leaf's. ``low[node, i, j]`` and ``high``
    bound the distances from split point ``i`` to the rows under ``j``; the last ``i`` stands
    for the square of those rows' length instead.
    """

    def __init__(self, sample: np.ndarray, leaf_sample: float):
        self.splits, self.children, self.leaves = [], [], 0
        self._grow(sample, leaf_sample)
        shape = (len(self.splits), SPLIT_POINTS + 1, SPLIT_POINTS)
        self.low, self.high, self.count = np.full(shape, np.inf), np.full(shape, -np.inf), np.zeros(shape, np.int64)

    def _grow(self, rows: np.ndarray, leaf_sample: float) -> int:
        if len(rows) > leaf_sample:
            # Of a few rows, those that lie far from each other.
            few = rows[: 3 * SPLIT_POINTS]
            chosen, apart = [0], distances(few, few[:1])[:, 0]
            while len(chosen) < SPLIT_POINTS and apart.max() > 0:
                chosen.append(int(apart.argmax()))
                apart = np.minimum(apart, distances(few, few[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                node, points = len(self.splits), few[chosen]
                self.splits.append(points)
                self.children.append([])
                nearest = distances(rows, points).argmin(1)
                self.children[node] = [self._grow(rows[nearest == j], leaf_sample) for j in range(len(points))]
                return node
        self.leaves += 1
        return -self.leaves

    def place(self, rows: np.ndarray, measure: bool = False) -> np.ndarray:
        """The leaf of every row; with ``measure`` the rows also widen the ranges on their way."""
        leaf, todo = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))] if self.splits else []
        for node, at in todo:
            far = distances(rows[at], self.splits[node])
            nearest = far.argmin(1)
            for j, child in enumerate(self.children[node]):
                here = at[nearest == j]
                if measure and len(here):
                    seen = np.column_stack([far[nearest == j], (rows[here] ** 2).sum(1)])
                    rank = [*range(seen.shape[1] - 1), SPLIT_POINTS]
                    self.low[node, rank, j] = np.minimum(self.low[node, rank, j], seen.min(0))
                    self.high[node, rank, j] = np.maximum(self.high[node, rank, j], seen.max(0))
                    self.count[node, rank, j] += len(here)
                if child >= 0:
                    todo.append((child, here))
                else:
                    leaf[here] = -1 - child
        return leaf

    def reached(self, rows: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which leaves (columns) can hold a vector whose inner product with a row is from ``least`` to ``most``."""
        found = np.full((len(rows), self.leaves), not self.splits)
        todo = [(0, np.arange(len(rows)))] if self.splits else []
        own = (rows**2).sum(1)[:, None]
        for node, at in todo:
            size = len(self.splits[node])
            far = distances(rows[at], self.splits[node])[:, :, None]
            low, high = self.low[node, :size, :size], self.high[node, :size, :size]
            shortest, longest = self.low[node, -1, :size], self.high[node, -1, :size]
            with np.errstate(all="ignore"):
                slack = 1e-6 * (1 + np.sqrt(own[at]) + np.sqrt(longest))
                inner = np.sqrt(np.maximum(own[at] + shortest - 2 * most[at, None], 0)) - slack
                outer = np.sqrt(np.maximum(own[at] + longest - 2 * least[at, None], 0)) + slack
                apart = (low > far + outer[:, None]) | (high < far - outer[:, None]) | (high < inner[:, None] - far)
            left = ~apart.any(1) & (self.count[node, -1, :size] > 0)
            for j, child in enumerate(self.children[node]):
                here = at[left[:, j]]
                if child >= 0:
                    todo.append((child, here))
                else:
                    found[here, -1 - child] = True
        return found


def fitted_tree(rows: DataFrame, total: int) -> tuple[SplitTree, np.ndarray]:
    """A tree over ``rows``, and in how many cells each leaf is cut; what reaches the driver is as large as the tree."""
    chance = min(1.0, SAMPLE_ROWS / total)
    sample = rows.filter(F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(1 << 30)) < chance * (1 << 30)).select(
        "embedding").limit(2 * SAMPLE_ROWS).toArrow()["embedding"].combine_chunks()
    tree = SplitTree(vectors_of(sample), max(CELL_ROWS * chance, 8))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = np.zeros(tree.leaves, np.int64)
        for batch in batches:
            leaves += np.bincount(tree.place(vectors_of(batch.column("embedding")), measure=True), minlength=tree.leaves)
        ranges = [x.ravel() for x in (tree.low, tree.high, tree.count)]
        none = np.zeros(tree.leaves)
        yield pa.record_batch({"at": np.arange(len(ranges[0]) + tree.leaves), "low": np.append(ranges[0], none),
                               "high": np.append(ranges[1], none), "n": np.append(ranges[2], leaves)})

    seen = rows.select("embedding").mapInArrow(measured, "at long, low double, high double, n long").filter("n > 0").groupBy(
        "at").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).toPandas()
    leaves = np.zeros(tree.leaves, np.int64)
    ranges = seen[seen["at"] < tree.low.size]
    for kept, name in ((tree.low, "low"), (tree.high, "high"), (tree.count, "n")):
        kept.flat[ranges["at"].to_numpy()] = ranges[name].to_numpy()
    counted = seen[seen["at"] >= tree.low.size]
    leaves[counted["at"].to_numpy() - tree.low.size] = counted["n"].to_numpy()
    return tree, np.maximum(-(-leaves // CELL_ROWS), 1)


def highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest finite scores in every row; of equal ones the first."""
    if not scores.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    count = min(count, scores.shape[1])
    least = -np.partition(-scores, count - 1, axis=1)[:, count - 1 : count]
    row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _search(cells: DataFrame, queries: DataFrame, chunks: int, tree: SplitTree, cuts: np.ndarray, count: int,
            allowed: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
            window: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]] | None) -> DataFrame:
    """The ``count`` highest scores for every query and positive, from each cell that can hold some.

    ``window`` gives the least and highest score that a query looks for, from the scores of
    its positives; without it a query looks at one cell of its own leaf. ``allowed`` says which
    scores count, given whether labels are equal and the positive's score.
    """
    first = np.cumsum(cuts) - cuts

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = vectors_of(batch.column("embedding"))
            ids = batch.column("anchor_id").to_numpy()
            spread = mixed(ids.view(np.uint64)) >> np.uint64(20)
            if window is None:
                leaf, at = tree.place(rows), np.arange(len(rows))
                cell = first[leaf] + (spread % cuts[leaf].astype(np.uint64)).astype(np.int64)
            else:
                scores = batch.column("scores")
                at, leaf = np.nonzero(tree.reached(rows, *window(vectors_of(scores))))
                at, leaf = np.repeat(at, cuts[leaf]), np.repeat(leaf, cuts[leaf])
                run = np.flatnonzero(np.append(True, (leaf[1:] != leaf[:-1]) | (at[1:] != at[:-1]))[: len(at)])
                cell = first[leaf] + np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            for i in range(0, len(at), CHUNK_QUERIES):
                part = slice(i, i + CHUNK_QUERIES)
                yield pa.record_batch([*batch.take(pa.array(at[part])).columns, pa.array(cell[part]),
                                       pa.array((spread[at[part]] % np.uint64(chunks)).astype(np.int64))],
                                      names=[*batch.schema.names, "cell", "chunk"])

    def scored(rows: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(asking):
            rows = rows.sort_by("vec_id")
            column = {c: rows[c].combine_chunks() for c in ("vec_id", "label", "embedding")}
            ids, labels = column["vec_id"].to_numpy(), column["label"].to_numpy()
            vectors = vectors_of(column["embedding"])
            for i in range(0, len(asking), 1024):
                some = {c: asking[c].slice(i, 1024).combine_chunks() for c in asking.column_names}
                anchor = some["anchor_id"].to_numpy()
                score = vectors_of(some["embedding"]) @ vectors.T
                score[anchor[:, None] == ids] = -np.inf
                same = some["label"].to_numpy()[:, None] == labels
                positives = some["positives"].flatten().to_numpy().reshape(len(anchor), -1)
                for positive, bound in zip(positives.T, vectors_of(some["scores"]).T):
                    row, at = highest(np.where(allowed(score, same, bound[:, None]), score, -np.inf), count)
                    out.append(pa.table({"anchor_id": anchor[row], "positive_id": positive[row],
                                         "positive_score": bound[row], "vec_id": ids[at], "score": score[row, at]}))
        return pa.concat_tables(out) if out else _FOUND_SCHEMA.empty_table()

    asked = queries.mapInArrow(routed, f"{_QUERY}, cell long, chunk long").groupBy("cell", "chunk")
    spread = cells.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    return spread.groupBy("cell", "chunk").cogroup(asked).applyInArrow(scored, _FOUND)


def _ranked(found: DataFrame, groups: list[str], count: int) -> DataFrame:
    """The best ``count`` rows of every group with their ``rank``: higher scores first, then smaller ids."""
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id, label, embedding`` of the rows that take part, with vectors of one length, and their number."""
    whole = F.col("embedding").cast("array<double>")
    finite = F.forall(whole, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = written_once(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       whole.alias("embedding")).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    total, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    rest = F.array_repeat(F.lit(0.0), F.lit(max(longest or 1, 1)) - F.size("embedding"))
    return rows.withColumn("embedding", F.concat("embedding", rest)), total


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product with the anchor; higher ones come first, and of equal ones
    the smaller ``vec_id``. The positives of an anchor are its best other rows with the same
    label. For each of them the best rows with another label follow whose score is at least
    ``least_percent`` of the positive's, and not above it. All of them are found, none is
    missed. ``anchors`` is a condition that picks the anchors among the rows.

    Rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) with a null in any of these or a
    null or non-finite component take no part. Of rows that repeat a ``vec_id`` the one with
    the smallest label and vector counts. Shorter vectors count as if they ended in zeros.
    Other columns are ignored.
    """
    rows, total = usable_vectors(vectors)
    if not total:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score double, negative_score double")
    tree, cuts = fitted_tree(rows, total)
    first = np.cumsum(cuts) - cuts

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.place(vectors_of(batch.column("embedding")))
            spread = mixed(batch.column("vec_id").to_numpy().view(np.uint64)) % cuts[leaf].astype(np.uint64)
            yield pa.record_batch([*batch.columns, pa.array(first[leaf] + spread.astype(np.int64))],
                                  names=[*batch.schema.names, "cell"])

    cells = rows.mapInArrow(placed, "vec_id long, label long, embedding array<double>, cell long")
    asking = rows.filter(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "embedding")
    chunks = max(-(-asking.count() // CHUNK_QUERIES), 1)

    def same_label(score: np.ndarray, same: np.ndarray, bound: np.ndarray) -> np.ndarray:
        return same & (score >= bound)

    def near_positive(score: np.ndarray, same: np.ndarray, bound: np.ndarray) -> np.ndarray:
        return ~same & (100 * score <= 100 * bound) & (100 * score >= least_percent * bound)

    def above(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return bounds[:, 0], np.full(len(bounds), np.inf)

    def below_positives(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nanmin(scores, 1) * least_percent / 100, np.nanmax(scores, 1)

    # A first look at one cell gives a score that the last positive reaches at least.
    nothing = F.array(F.lit(0).cast("long")).alias("positives")
    glance = _search(cells, asking.select("*", nothing, F.array(F.lit(float("-inf"))).alias("scores")), chunks, tree, cuts,
                     positives, same_label, None)
    bounds = glance.groupBy("anchor_id").agg(F.min("score").alias("bound"), F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= positives).drop("n")
    bounded = asking.join(bounds, "anchor_id", "left").select(
        "anchor_id", "label", "embedding", nothing, F.array(F.coalesce("bound", F.lit(float("-inf")))).alias("scores"))
    best = _ranked(_search(cells, bounded, chunks, tree, cuts, positives, same_label, above), ["anchor_id"], positives)

    def filled(column: str, rest: Column) -> Column:
        return F.concat(f"best.{column}", F.array_repeat(rest, F.lit(positives) - F.size("best"))).alias(column)

    chosen = best.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("positives"), F.col("score").alias("scores"))).alias("best"))
    paired = asking.join(chosen, "anchor_id").select(
        "anchor_id", "label", "embedding", filled("positives", F.lit(0).cast("long")), filled("scores", F.lit(float("nan"))))
    found = _search(cells, paired, chunks, tree, cuts, negatives, near_positive, below_positives)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
