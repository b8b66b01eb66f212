"""Near-duplicate embeddings: Euclidean locality-sensitive hashing, then exact cosines.

Vectors are scaled to length one, where a high cosine means a small Euclidean
distance. Each table projects them on random Gaussian directions and cuts every
projection into intervals of equal width; vectors in the same intervals of a table
are candidates (Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions", SoCG 2004). Every candidate pair is then verified by its cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from keyflow.llm.words import mixed
from keyflow.operators.components import connected_components
from keyflow.session import shared_dir
from keyflow.sources.logs import table_path

LEAST_COSINE = 0.95


def vectors_of(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists have equal length, as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; by their largest component first, so no square overflows or vanishes."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_ids(vector: Column, size: int, tables: int, projections: int, width: float, seed: int) -> Column:
    """One bucket id per table for every vector of ``size`` components."""
    random = np.random.default_rng([seed, size])
    directions = random.standard_normal((size, tables * projections))
    offsets = random.uniform(0, width, tables * projections)

    @F.arrow_udf("array<long>")
    def ids(column: pa.Array) -> pa.Array:
        cells = np.floor((unit(vectors_of(column)) @ directions + offsets) / width).astype(np.int64).view(np.uint64)
        cells = cells.reshape(len(column), tables, projections)
        bucket = np.zeros((len(column), tables), np.uint64)
        for i in range(projections):
            bucket = mixed(bucket + cells[:, :, i])
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * tables, bucket.view(np.int64).ravel())

    return ids(vector)


@F.arrow_udf(DoubleType())
def cosine(one: pa.Array, two: pa.Array) -> pa.Array:
    """Cosine of two vectors, in double precision."""
    return pa.array((unit(vectors_of(one)) * unit(vectors_of(two))).sum(1))


def similar_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, tables: int = 32, projections: int = 18,
                    width: float = 2.0, seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable, and ``kept`` marks the row that stands for its component. The
    default tables miss about one pair in twenty at a cosine of 0.95 and almost none from
    0.97. Equal vectors are reduced to one before the search. A vector that is null,
    empty or all zeros, or has a null or non-finite component, links with nothing; only
    vectors of equal length link.
    """
    shared_dir(vectors.sparkSession)
    whole = F.col("embedding").cast("array<double>")
    finite = F.forall(whole, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists(whole, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", usable.alias("usable"))
    distinct = (rows.filter("usable").groupBy("embedding")
                .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))).checkpoint()
    sizes = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]
    links = None
    for size in sizes:
        own = distinct.filter(F.size("embedding") == size)
        entries = own.select("node", F.posexplode(bucket_ids(F.col("embedding"), size, tables, projections, width, seed))
                             .alias("table", "bucket"))
        one, two = entries.alias("one"), entries.alias("two")
        pairs = one.join(two, (F.col("one.table") == F.col("two.table")) & (F.col("one.bucket") == F.col("two.bucket"))
                         & (F.col("one.node") < F.col("two.node"))).select(
            F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()
        known = own.select("node", "embedding", "copies")
        close = (pairs.join(known.toDF("a", "vector_a", "copies_a"), "a").join(known.toDF("b", "vector_b", "copies_b"), "b")
                 .filter(cosine("vector_a", "vector_b") >= least_cosine).select("a", "b", "copies_a", "copies_b"))
        links = close if links is None else links.union(close)
    if links is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    links = links.checkpoint()
    degree = (links.select(F.col("a").alias("node"), F.col("copies_b").alias("others"))
              .union(links.select("b", "copies_a")).groupBy("node").agg(F.sum("others").alias("others")))
    groups = (distinct.join(degree, "node", "left").join(connected_components(links), "node", "left")
              .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    linked = rows.filter("usable").join(groups, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~F.col("usable")).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate groups of every embedding, whatever its label."""
    return similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
