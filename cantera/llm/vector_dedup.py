"""Near-duplicate embeddings within a label, by randomly rotated binary codes.

A code keeps the signs of a vector's coordinates after a random rotation, with a
correction factor: the inner product of the vector with its own code. Code and factor
give an unbiased estimate of the vector's inner product with any other vector, and a
bound on its error. Pairs whose estimate stays below the threshold by more than the
bound are done; the others are computed exactly in double precision.

Pairs to estimate come from TABLES of buckets: vectors of one label whose signs agree
in a few places. More vectors in a label mean more places, so buckets keep their size,
and more tables, so that a pair at the threshold shares no bucket in one case in a
million. A pair counts in the first bucket it shares. Large buckets are cut into tiles,
pairs of blocks, that different tasks compare. Links leave a task as counts, and as one
link for each member of a group, never as all pairs.

Defined results for odd rows: equal vectors of a label are compared once and count as
links of each other; a null label, or a vector that is null, zero, has null or
non-finite components or another length than most, links with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.components import connected_components, merge_labels
from cantera.llm.tables import read_table, saved
from cantera.llm.vectors import matrix, of_one_length, rotation, unit, usable

MIN_COSINE = 0.98
BUCKET_ROWS = 512
BLOCK_ROWS = 2048
MISSED = 1e-6
#: Standard deviations that the error bound allows for.
DEVIATIONS = 6.0


def table_plan(largest_label: int, min_cosine: float) -> tuple[int, int]:
    """Signs in a bucket's key and number of tables for labels of up to so many vectors."""
    signs = max(0, round(math.log2(max(1, largest_label) / BUCKET_ROWS)))
    agree = (1 - math.acos(min_cosine) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(MISSED) / math.log(1 - agree))


def table_keys(units: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table; every table reads its own signs."""
    size, keys = units.shape[1], []
    per_rotation = max(1, size // max(1, signs))
    for table in range(tables):
        if table % per_rotation == 0:
            turned = units @ rotation(size, 1000 + table) > 0
        at = np.arange(signs) + table % per_rotation * signs
        keys.append(turned[:, at % size] @ (1 << np.arange(signs, dtype=np.int64)))
    return np.stack(keys, 1)


def exact_links(left: np.ndarray, right: np.ndarray, min_cosine: float, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with at least that cosine; estimates from binary codes decide which are computed."""
    size = left.shape[1]
    a, b = left @ turn, right @ turn
    code = np.where(a > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (a * code).sum(1)
    estimate = (code.astype(np.float32) @ b.T.astype(np.float32)) / factor[:, None].astype(np.float32)
    bound = DEVIATIONS * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(1, size - 1))
    i, j = np.nonzero(estimate >= (min_cosine - bound - 1e-5)[:, None])
    near = np.concatenate([np.zeros(0, bool), *[
        np.einsum("ij,ij->i", left[i[at : at + 100_000]], right[j[at : at + 100_000]]) >= min_cosine for at in range(0, len(i), 100_000)
    ]])
    return i[near], j[near]


def link_vectors(classes: DataFrame, min_cosine: float) -> DataFrame:
    """Partial link counts and links of distinct vectors.

    ``classes`` has id, label, embedding and copies. Returns rows of id and n_links, and rows of id and other.
    """
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs, tables = table_plan(largest, min_cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = table_keys(unit(matrix(batch.column(3))), signs, tables)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * tables, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "label", "copies", "embedding", "keys"])

    schema = "id long, label long, copies long, embedding array<double>, keys array<long>"
    columns = classes.select("id", F.col("label").cast("long"), "copies", F.col("embedding").cast("array<double>"))
    placed = saved(columns.mapInArrow(place, schema), "vector-keys")
    rows = placed.select("*", F.posexplode("keys").alias("table", "bucket"))
    bucket = ["label", "table", "bucket"]
    large = (
        placed.select("label", F.posexplode("keys").alias("table", "bucket")).groupBy(*bucket).count()
        .where(F.col("count") > BLOCK_ROWS).select(*bucket, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    blocks = rows.join(large, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tiles = blocks.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "id", "copies", "embedding", "keys", "table", "block",
        F.concat_ws(":", *bucket, F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            held = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            ids, copies = (held.column(i).to_numpy() for i in (0, 1))
            vectors, keys = unit(matrix(held.column(2))), matrix(held.column(3)).astype(np.int64)
            table, block = held.column(4)[0].as_py(), held.column(5).to_numpy()
            low = np.flatnonzero(block == block.min())
            high = np.flatnonzero(block == block.max())
            own = block.min() == block.max()
            if own and len(set(held.column(6)[0].as_py().split(":")[-2:])) > 1:
                return None  # the tile's other block is empty
            i, j = exact_links(vectors[low], vectors[high], min_cosine, turn)
            i, j = low[i], high[j]
            first = (i < j if own else np.ones(len(i), bool)) & ~(keys[i, :table] == keys[j, :table]).any(1)
            i, j = i[first], j[first]
            counts = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            labels = merge_labels(np.arange(len(ids)), i, j)
            at = np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(counts[at].astype(np.int64)), pa.array(ids[labels[at]])], ["id", "n_links", "other"])

        turn, parts, tile = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            if turn is None:
                turn = rotation(len(batch.column(2)[0]), 1)
            names = np.array(batch.column(6).to_pylist())
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if names[start] != tile and parts:
                    if (done := flush(parts)) is not None:
                        yield done
                    parts = []
                tile = names[start]
                parts.append(batch.slice(start, end - start))
        if parts and (done := flush(parts)) is not None:
            yield done

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "id long, n_links long, other long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Add to each vec_id its number of links, its component and whether it is kept.

    ``vectors`` has vec_id, label and embedding.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    valid = of_one_length(vectors.where(F.col("label").isNotNull() & usable("embedding")), "embedding")
    same = ["label", "embedding"]
    classes = saved(valid.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    found = saved(link_vectors(classes, min_cosine), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("id", "member")
    counts = found.groupBy(F.col("id").alias("counted")).agg(F.sum("n_links").alias("n_links"))
    results = saved(
        classes.join(groups, F.col("id") == F.col("member"), "left")
        .join(counts, F.col("id") == F.col("counted"), "left")
        .select(
            *[F.col(c).alias(f"class_{c}") for c in same],
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        ),
        "vector-groups",
    )
    matched = vectors.join(results, [F.col(c) == F.col(f"class_{c}") for c in same], "left")
    component = F.coalesce("component", "vec_id")
    return matched.select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def find_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within their labels."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
