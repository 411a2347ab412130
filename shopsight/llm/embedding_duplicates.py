"""Near-duplicate embeddings by quantised tile products with exact error bounds.

Vectors are dealt into blocks, and every pair of blocks is a tile that one task
compares. In a tile each unit vector is rounded to signed bytes and a scale.
The length of what rounding took away is known for each vector, so the product
of two rounded vectors plus a bound from these lengths can't lie below their
cosine. Only pairs whose upper bound reaches the threshold are computed again
in double precision. The bound is part of the product, as two more components.

Every pair of different vectors is looked at, so the work grows with the square
of their number. A tile returns one row for each vector that has links in it,
not its pairs; identical vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.operators.graph import component_roots
from shopsight.session import run_dir

COSINE = 0.9
BLOCK_VECTORS, STRIP, PAIRS = 4096, 512, 1 << 17


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signed bytes, a scale for each vector, and an upper bound of the length of the rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-6


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of ``a`` and ``b``, both of unit vectors, with a product of ``threshold`` or more."""
    (codes_a, scale_a, error_a), (codes_b, scale_b, error_b) = quantise(a), quantise(b)
    # x.y <= x^.y^ + |x - x^| |y^| + |x| |y - y^|, and |y^| <= 1 + |y - y^|
    left = np.column_stack([codes_a * scale_a[:, None], error_a * (1 + error_b.max(initial=0)), np.ones(len(a))]).astype(np.float32)
    right = np.column_stack([codes_b * scale_b[:, None], np.ones(len(b)), error_b]).astype(np.float32)
    found = []
    for low in range(0, len(a), STRIP):
        x, y = np.divmod(np.flatnonzero(left[low:low + STRIP] @ right.T >= threshold - 1e-5), len(b))
        x += low
        for i in range(0, len(x), PAIRS):
            p, q = x[i:i + PAIRS], y[i:i + PAIRS]
            sure = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
            found.append((p[sure], q[sure]))
    return tuple(np.concatenate(z) for z in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))


def _compare(threshold: float):
    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        keys, copies = tile["key"].to_numpy(), tile["copies"].to_numpy()
        own = tile["own"].to_numpy()
        vectors = tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(keys), -1)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        one = np.flatnonzero(own == own.min())
        other = one if own.min() == own.max() else np.flatnonzero(own != own.min())
        if tile["i"][0] != tile["j"][0] and other is one:
            return pa.table({"key": keys[:0], "other": keys[:0], "n": copies[:0]})
        p, q = close_pairs(vectors[one], vectors[other], threshold)
        p, q = one[p], other[q]
        if other is one:
            p, q = p[p != q], q[p != q]
        else:
            p, q = np.concatenate([p, q]), np.concatenate([q, p])
        links = np.bincount(p, copies[q], minlength=len(keys)).astype(np.int64)
        label = np.arange(len(keys))
        while True:
            least = label.copy()
            np.minimum.at(least, p, label[q])
            least = least[least]
            if (least == label).all():
                break
            label = least
        some = links > 0
        return pa.table({"key": keys[some], "other": keys[label[some]], "n": links[some]})
    return run


def embedding_classes(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is at least ``threshold``;
    ``n_links`` counts the other rows linked to a row, ``component_id`` is the
    least ``vec_id`` that links reach, and ``kept`` marks the row that has it.
    Vectors that are null, empty or zero, or that hold null or non-finite
    components, have no links, and neither have vectors of different lengths.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "embedding-classes")
    fit = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
           & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", F.when(fit, F.xxhash64("embedding")).alias("key"), "embedding")
    (rows.where("key IS NOT NULL").groupBy("key", "embedding").agg(F.count(F.lit(1)).alias("copies"))
     .withColumn("size", F.size("embedding")).write.parquet(f"{path}/distinct"))
    distinct = spark.read.parquet(f"{path}/distinct")
    blocks = -(-distinct.count() // BLOCK_VECTORS) or 1
    own = F.pmod("key", F.lit(blocks)).cast("int")
    tiles = (distinct.withColumn("own", own).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumns({"i": F.least("own", "block"), "j": F.greatest("own", "block")}))
    (tiles.groupBy("size", "i", "j").applyInArrow(_compare(threshold), "key long, other long, n long")
     .write.parquet(f"{path}/links"))
    links = spark.read.parquet(f"{path}/links")

    near = links.groupBy("key").agg(F.sum("n").alias("near"))
    roots = component_roots(spark, links, "key", "other").withColumnRenamed("node", "key")
    keys = (rows.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
            .join(near, "key", "left").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    least = keys.groupBy("root").agg(F.min("least").alias("component"))
    known = keys.join(least, "root").select("key", "component", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n"))
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return (rows.select("vec_id", "key").join(known, "key", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))
