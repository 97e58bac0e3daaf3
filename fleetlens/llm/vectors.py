"""Near-duplicate vectors by random-hyperplane hashing with exact verification.

Every table hashes a vector to its sides of several random hyperplanes. Vectors
of one label that lie on the same sides meet in a bucket, where their cosines
are computed in double precision, block by block. A pair that meets in several
tables counts in the first of them, so link counts are exact sums; and a block
returns one row per linked vector, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.grouping import gathered
from fleetlens.llm.storage import stored
from fleetlens.operators.graph import connected_components

COSINE = 0.98
MISSED = 1e-5  # chance that a pair at the threshold meets in no table
IN_BUCKET = 16  # unrelated vectors expected in a bucket
BLOCK = 512


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows have one length, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _sides(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """The bucket of each vector in each table."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * bits))
    return (vectors @ planes > 0).reshape(-1, tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _tables_for(rows: int, cosine: float) -> tuple[int, int]:
    """Tables and bits: buckets keep their size as rows grow, and the chance to miss a pair stays at MISSED."""
    bits = max(4, math.ceil(math.log2(rows / IN_BUCKET + 1)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - together)), bits


def _hash_batches(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(x) for x in batch.column(1)])
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            buckets = _sides(matrix(part.column(1)), tables, bits)
            offsets = pa.array(np.arange(0, buckets.size + 1, tables, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel()))], ["vec_id", "buckets"])


def _link_group(rows: pa.Table, tables: int, bits: int, cosine: float) -> pa.RecordBatch:
    """Links inside each part: per vector their number and the smallest vector it hangs together with."""
    part, table, own, one_block, ids, copies = (rows[i].to_numpy() for i in range(6))
    size = rows["size"].to_numpy()
    found = []
    for length in np.unique(size):
        chosen = np.flatnonzero(size == length)
        vectors = matrix(rows["embedding"].take(pa.array(chosen)).combine_chunks())
        buckets = _sides(vectors, tables, bits)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        close = (unit @ unit.T >= cosine) & (part[chosen][:, None] == part[chosen])
        np.fill_diagonal(close, False)
        left, right = np.nonzero(close)
        at = chosen[left]
        met = (buckets[left] == buckets[right]) & (np.arange(tables) < table[at][:, None])
        new = ~met.any(axis=1) & (one_block[at] | (own[at] != own[chosen[right]]))
        found.append((at[new], chosen[right][new]))
    left, right = (np.concatenate(x) for x in zip(*found))
    links = np.bincount(left, copies[right], len(ids)).astype(np.int64)
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, left, before[right])
    some = np.unique(left)
    return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, root)], ["vec_id", "links", "root"])


def near_duplicate_vectors(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, and group what hangs together.

    Reads ``vec_id``, ``embedding`` and ``label``. Returns one row per distinct
    ``vec_id``: ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable by links) and ``kept``, true for that
    vector. Vectors without a label or direction (null, empty, zero, or with a
    null or non-finite component) link with nothing, nor do vectors of
    different lengths. Of rows that repeat a ``vec_id`` the smallest by label
    and vector counts. Rows without ``vec_id`` are left out. An empty table
    gives an empty result.

    Equal vectors are one vector with a number of copies in the search. Large
    buckets are split into blocks that are compared two by two.
    """
    rows = rows.filter("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("v"))
    good = F.col("v.label").isNotNull() & usable(F.col("v.embedding"))
    rows = stored(
        rows.select("vec_id", "v.*", good.alias("good"))
        .withColumns({"content_a": F.xxhash64("embedding"), "content_b": F.xxhash64(F.lit(1), "embedding")}),
        "vectors",
    )
    content = ["label", "content_a", "content_b"]
    classes = stored(rows.filter("good").groupBy(*content).agg(F.min("vec_id").alias("first_id"), F.count("vec_id").alias("copies")), "vector-classes")
    unique = rows.select("vec_id", "label", "embedding").join(classes.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, bits = _tables_for(largest, cosine)

    hashed = unique.select("vec_id", "embedding").mapInArrow(lambda b: _hash_batches(b, tables, bits), "vec_id long, buckets array<long>")
    shape = unique.select("vec_id", "label", F.size("embedding").alias("size"))
    placed = hashed.join(shape, "vec_id").select("vec_id", "label", "size", F.posexplode("buckets").alias("table", "bucket"))
    placed = stored(placed, "vector-buckets")
    keys = ["label", "size", "table", "bucket"]
    blocks = placed.groupBy(*keys).agg(F.count("vec_id").alias("n")).filter("n > 1").select(*keys, F.ceil(F.col("n") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    compared = placed.join(blocks, keys).select("vec_id", *keys, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    part = F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other"))
    compared = compared.select("vec_id", part.alias("part"), "size", "table", "own", (F.col("own") == F.col("other")).alias("same"))
    # A part of two blocks holds one row per vector whose own and other block differ.
    compared = compared.join(unique.select("vec_id", "copies", "embedding"), "vec_id").select("part", "table", "own", "same", "vec_id", "copies", "size", "embedding")
    links = stored(
        compared.repartition("part").sortWithinPartitions("part").mapInArrow(
            lambda b: gathered(b, BLOCK // 2, lambda t: _link_group(t, tables, bits, cosine)), "vec_id long, links long, root long"
        ),
        "vector-links",
    )
    groups = connected_components(classes.select(F.col("first_id").alias("id")), links.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    counted = links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    classes = classes.join(groups.withColumnRenamed("id", "first_id"), "first_id").join(counted, "first_id", "left")
    classes = classes.select(*content, "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.lit(True).alias("good"))
    found = rows.select("vec_id", "good", *content).join(classes, [*content, "good"], "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
