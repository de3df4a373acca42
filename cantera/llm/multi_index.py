"""Nearest vectors by cosine with an inverted multi-index.

Vectors are cut in half and each half is quantised with a codebook of its own; a pair
of centroids is a cell. A query visits cells in order of the summed distance of its
halves to the centroids, with a heap, until they hold a set number of vectors, and the
vectors in them are ranked by exact cosine. Every vector is indexed.

How many vectors to visit is measured on the whole table: a bounded number of sample
queries is compared with every vector, and the cells are followed until TARGET_RECALL
of their true nearest are reached. The share of the table that a query visits falls as
the table grows, as its nearest vectors come nearer.

Neighbouring cells form blocks of about equal size and a large cell spans several. A
query goes to the blocks that hold its cells; vectors stay where they are, but for
blocks with very many visitors, which several tasks share. Equal vectors are searched
once; of each, only the smallest ids can be among the nearest.

Defined results for odd rows: vectors that are null, zero or have null or non-finite
components are neither queries nor candidates, nor are those of another length than
most; ties go to the smaller vec_id; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.tables import read_table, saved
from cantera.llm.vectors import matrix, of_one_length, unit, usable

NEAREST = 5
SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 400
TARGET_RECALL = 0.97
#: Mean number of vectors in a cell while the codebooks grow, and their largest size.
CELL_ROWS = 4
MAX_CENTROIDS = 1024
#: Vectors in a block, and visiting queries that one task compares with it.
BLOCK_ROWS = 4096
PART_QUERIES = 4096


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids; a centroid without rows stays where it is."""
    centres = rows[np.random.default_rng(7).choice(len(rows), size, replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(rows, centres).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class MultiIndex:
    def __init__(self, sample: np.ndarray, size: int):
        self.half = max(1, sample.shape[1] // 2)
        self.books = [fit_codebook(part, min(size, len(sample))) for part in self.halves(sample)]

    def halves(self, rows: np.ndarray) -> list[np.ndarray]:
        return [rows[:, : self.half], rows[:, self.half :]]

    def distances(self, rows: np.ndarray) -> list[np.ndarray]:
        return [squared_distances(part, book) for part, book in zip(self.halves(rows), self.books, strict=True)]

    def cells(self, rows: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(1) for d in self.distances(rows))
        return first * len(self.books[1]) + second

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
        """Summed distances and cells, nearest first: a heap holds the next pair of each row that was begun."""
        order_a, order_b, width = np.argsort(first).tolist(), np.argsort(second).tolist(), len(second)
        a, b = np.sort(first).tolist(), np.sort(second).tolist()
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            distance, i, j = heapq.heappop(heap)
            yield distance, order_a[i] * width + order_b[j]
            if j + 1 < width:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))

    def visited(self, rows: np.ndarray, counts: np.ndarray, wanted: float) -> Iterator[tuple[float, np.ndarray]]:
        """For each query the distance up to which it visits cells to see ``wanted`` vectors, and those cells that hold any."""
        held = counts.tolist()
        for first, second in zip(*self.distances(rows), strict=True):
            seen, cells, distance = 0, [], 0.0
            for distance, cell in self.visit(first, second):
                if held[cell]:
                    cells.append(cell)
                    seen += held[cell]
                    if seen >= wanted:
                        break
            yield distance, np.array(cells)


def true_nearest(entries: DataFrame, queries: np.ndarray, ids: np.ndarray, nearest: int) -> DataFrame:
    """The nearest vectors of a few queries by comparison with every entry: ``query`` (its row), ``cell`` and ``cosine``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cosine, cell = np.zeros((len(queries), 0)), np.zeros((len(queries), 0), np.int64)
        for batch in batches:
            if len(batch):
                new = queries @ unit(matrix(batch.column(1))).T
                new[ids[:, None] == batch.column(0).to_numpy()] = -2
                cosine = np.hstack([cosine, new])
                cell = np.hstack([cell, np.broadcast_to(batch.column(2).to_numpy(), new.shape)])
                best = np.argsort(-cosine, axis=1, kind="stable")[:, :nearest]
                cosine, cell = np.take_along_axis(cosine, best, 1), np.take_along_axis(cell, best, 1)
        query = np.repeat(np.arange(len(queries)), cosine.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(cell.ravel()), pa.array(cosine.ravel())], ["query", "cell", "cosine"])

    found = entries.select("id", "embedding", "cell").mapInArrow(compare, "query long, cell long, cosine double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("cosine"), "cell"))
    return found.where("cosine > -2").withColumn("place", place).where(F.col("place") <= nearest).drop("place")


def vectors_to_visit(index: MultiIndex, counts: np.ndarray, queries: np.ndarray, true: pa.Table, recall: float) -> float:
    """How many vectors queries must visit to reach that share of their true nearest."""
    first, second = index.distances(queries)
    width, needed = second.shape[1], []
    for query, cell in zip(true.column("query").to_pylist(), true.column("cell").to_pylist(), strict=True):
        distance = first[query][:, None] + second[query]
        needed.append(counts[distance.ravel() <= distance[cell // width, cell % width]].sum())
    return float(np.quantile(needed, recall)) if needed else math.inf


def lay_out(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each cell and how many it spans.

    Cells fill a block together until it is full; a cell larger than a block has its own.
    """
    first, spans, block, held = [], [], 0, 0
    for n in counts.tolist():
        if held and held + n > BLOCK_ROWS:
            block, held = block + 1, 0
        span = max(1, -(-n // BLOCK_ROWS))
        first.append(block)
        spans.append(span)
        held += n
        if span > 1:
            block, held = block + span, 0
    return np.array(first), np.array(spans)


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """The nearest other vectors of each query: query_id, rank, vec_id and score.

    ``vectors`` has vec_id and embedding.
    """
    valid = of_one_length(vectors.where(usable("embedding")), "embedding").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query")
    )
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = saved(
        valid.withColumn("place", place).where(F.col("place") <= nearest + 1)
        .groupBy("embedding").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    searched = saved(
        valid.where("is_query").select("vec_id", "embedding").join(distinct.select("embedding", "id"), "embedding").select("vec_id", "id"),
        "searched-vectors",
    )
    total = distinct.count()
    if total == 0:
        return searched.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")
        )
    chosen = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("id", "embedding").toArrow()
    sample = unit(matrix(chosen.column("embedding").combine_chunks()))
    index = MultiIndex(sample, min(MAX_CENTROIDS, max(2, round(math.sqrt(total / CELL_ROWS)))))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index.cells(unit(matrix(batch.column(1)))))], ["id", "embedding", "cell"])

    entries = saved(distinct.select("id", "embedding").mapInArrow(assign, "id long, embedding array<double>, cell long"), "indexed-vectors")
    # one number for each pair of centroids, of which there are at most MAX_CENTROIDS squared
    counts = np.zeros(len(index.books[0]) * len(index.books[1]), np.int64)
    sizes = entries.groupBy("cell").count().toArrow()
    counts[sizes.column("cell").to_numpy()] = sizes.column("count").to_numpy()
    first_block, spans = lay_out(counts)
    asking = sample[:SAMPLE_QUERIES]
    true = true_nearest(entries, asking, chosen.column("id").to_numpy()[:SAMPLE_QUERIES], nearest).toArrow()
    wanted = vectors_to_visit(index, counts, asking, true, TARGET_RECALL)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                rows, blocks, reach = [], [], []
                for row, (distance, cells) in enumerate(index.visited(unit(matrix(part.column(1))), counts, wanted)):
                    here = set(first_block[cells].tolist())
                    for cell in cells[spans[cells] > 1]:
                        here.update(range(first_block[cell], first_block[cell] + spans[cell]))
                    rows += [row] * len(here)
                    blocks += sorted(here)
                    reach += [distance] * len(here)
                picked = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(blocks, pa.int64()), pa.array(reach)], ["id", "embedding", "block", "reach"])

    queries = entries.join(searched.select("id").distinct(), "id", "left_semi").select("id", "embedding")
    visits = saved(queries.mapInArrow(visit, "id long, embedding array<double>, block long, reach double"), "visits")
    parts = visits.groupBy("block").agg(F.ceil(F.count("*") / PART_QUERIES).alias("parts"))
    visits = visits.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cells = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first_block[cells] + ids % spans[cells])], ["id", "embedding", "cell", "block"])

    located = entries.mapInArrow(locate, "id long, embedding array<double>, cell long, block long")
    blocks = located.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def rank(block: pa.Table, asking: pa.Table) -> pa.Table:
        asked_ids, found_ids, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(block) and len(asking):
            block = block.sort_by("id")
            ids, cells = (block.column(c).to_numpy() for c in ("id", "cell"))
            rows = matrix(block.column("embedding").combine_chunks())
            units, lengths = unit(rows), np.linalg.norm(rows, axis=1)
            first, second = np.divmod(cells, len(index.books[1]))
            for at in range(0, len(asking), 500):
                part = asking.slice(at, 500)
                asked = matrix(part.column("embedding").combine_chunks())
                unit_asked = unit(asked)
                near = zip(part.column("id").to_pylist(), part.column("reach").to_pylist(), asked, unit_asked, *index.distances(unit_asked), strict=True)
                for id_, reach, vector, direction, to_first, to_second in near:
                    # a hair more than the reach, as the last bits of distances depend on the batch
                    here = np.flatnonzero(to_first[first] + to_second[second] <= reach + 1e-9)
                    here = here[np.argsort(-(units[here] @ direction), kind="stable")[: nearest + 1]]
                    asked_ids.append(np.full(len(here), id_))
                    found_ids.append(ids[here])
                    scores.append(np.einsum("ij,j->i", rows[here], vector) / (np.linalg.norm(vector) * lengths[here]))
        return pa.table([np.concatenate(c) for c in (asked_ids, found_ids, scores)], ["asked", "id", "score"])

    found = blocks.groupBy("block", "part").cogroup(visits.groupBy("block", "part")).applyInArrow(rank, "asked long, id long, score double")
    order = [F.desc("score"), "id"]
    near = found.withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy(*order))).where(F.col("place") <= nearest + 1)
    near = saved(near.join(distinct.select("id", "ids"), "id").select("asked", "score", F.explode("ids").alias("vec_id")), "near-vectors")
    pairs = searched.select(F.col("vec_id").alias("query_id"), F.col("id").alias("asked")).join(near, "asked").where("vec_id <> query_id")
    last = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", last).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding by id, its nearest among all others."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
