"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all runs of ``words`` words. Documents whose fingerprints differ in a few
bits are near copies. All such pairs of distinct fingerprints come from a self-join
of binary tries: pairs of nodes go down together, add up the bits in which they
differ, and are given up once over the allowed distance.

The tries are dealt out by blocks: cut into one block more than bits may differ,
two near fingerprints agree in one block entirely. So there is a trie for each
block, with that block rotated to the front, and its subtrees below the block go to
different tasks. A subtree with very many fingerprints is split further, into pairs
of nodes some levels down that are still within the distance.

Defined results for odd rows: a null or blank text has fingerprint zero and links
like any other; documents of fewer words than a run hash the whole sequence; repeated
rows fall into one group; a row without doc_id belongs to no group (null component).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.components import connected_components, merge_labels
from cantera.llm.tables import read_table, saved

RUN_WORDS = 3
MAX_BITS = 3
SEED = 42
#: A subtree with more fingerprints than this is split into pairs of its nodes.
SUBTREE_ROWS = 50_000
#: Small subtrees are compared together, about so many fingerprints at a time.
TOGETHER_ROWS = 100_000
#: Pairs of nodes with at most so many pairs of fingerprints are compared outright.
LEAF_PAIRS = 256
CHUNK_PAIRS = 2_000_000


def run_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words, in lower case (A to Z only), joined by a space."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    line, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    if len(tokens) <= words:
        return np.array([digest(line, SEED)], np.uint64)
    ends = list(accumulate((len(t) + 1 for t in tokens)))
    spans = zip([0, *ends], ends[words - 1 :], strict=False)
    return np.fromiter((digest(line[a : b - 1], SEED) for a, b in spans), np.uint64, len(tokens) - words + 1)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, the bits that are set in over half of them.

    Eight bits of every hash are counted at once, one in each byte of a word; runs of
    up to 255 hashes can't overflow a byte.
    """
    sizes = np.array([len(h) for h in hashes])
    full = np.flatnonzero(sizes)
    result = np.zeros(len(hashes), np.uint64)
    if not len(full):
        return result
    every, sizes = np.concatenate([hashes[i] for i in full]), sizes[full]
    runs = -(-sizes // 255)
    first_run = np.concatenate([[0], np.cumsum(runs)[:-1]])
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(sizes) - sizes, runs) + within * 255
    bits = np.zeros(len(full), np.uint64)
    for k in range(8):
        lanes = np.add.reduceat((every >> np.uint64(k)) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for byte in range(8):
            bits |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + k)
    result[full] = bits
    return result


def fingerprints(docs: DataFrame, words: int = RUN_WORDS) -> DataFrame:
    """The fingerprint (a long, by its bits) of every row's whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                bits = majority_bits([run_hashes(t, words) for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, bits long")


def near_pairs(codes: np.ndarray, nodes: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of near codes, by traversing pairs of trie nodes together.

    A node is a range of ``codes``, sorted within it. ``nodes`` has a row for each
    pair to start from: start and end of both ranges and the bits that differ above
    ``depth``. A node paired with itself gives each pair of codes once.
    """
    while len(nodes):
        a, a_end, b, b_end, bits = nodes.T
        pairs = (a_end - a) * (b_end - b)
        small = (pairs <= LEAF_PAIRS) | (depth == 64)
        leaves, sizes = nodes[small], pairs[small]
        for part in np.array_split(np.arange(len(leaves)), max(1, int(sizes.sum() // CHUNK_PAIRS))):
            yield from compare_leaves(codes, leaves[part], sizes[part], max_bits)
        nodes = nodes[~small]
        if not len(nodes):
            return
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        a, a_end, b, b_end, bits = nodes.T
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        children = [
            np.stack([a, a_mid, b, b_mid, bits], 1),
            np.stack([a_mid, a_end, b_mid, b_end, bits], 1),
            np.stack([a, a_mid, b_mid, b_end, bits + 1], 1),
            np.stack([a_mid, a_end, b, b_mid, bits + 1], 1)[other],
        ]
        nodes = np.concatenate(children)
        nodes = nodes[(nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2]) & (nodes[:, 4] <= max_bits)]
        depth += 1


def compare_leaves(codes: np.ndarray, leaves: np.ndarray, sizes: np.ndarray, max_bits: int):
    if not len(leaves):
        return
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = np.repeat(leaves[:, 3] - leaves[:, 2], sizes)
    i, j = np.repeat(leaves[:, 0], sizes) + step // width, np.repeat(leaves[:, 2], sizes) + step % width
    near = (i != j) & (np.bitwise_count(codes[i] ^ codes[j]) <= max_bits)
    yield i[near], j[near]


def whole_subtrees(batches: Iterator[pa.RecordBatch], keys: Sequence[str], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that end where a subtree ends; rows come sorted by the subtree's ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if sum(map(len, held)) >= rows:
            new = np.zeros(len(batch), bool)
            for key in keys:
                new |= batch.column(key).to_numpy() != held[-1].column(key)[-1].as_py()
            if new.any():
                cut = int(new.argmax())
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all near fingerprints.

    ``classes`` has one row for each distinct fingerprint: ``id`` and ``bits``. Within
    a task a group of near fingerprints gives a link for each member, not for each pair.
    """
    blocks = max_bits + 1
    width = 64 // blocks
    turned = F.expr(f"shiftleft(bits, turn * {width}) | if(turn = 0, 0L, shiftrightunsigned(bits, 64 - turn * {width}))")
    codes = classes.select("id", "bits", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("turn")).select(
        "id", "turn", turned.alias("code")
    )
    codes = codes.withColumn("block", F.expr(f"shiftrightunsigned(code, {64 - width})"))
    large = (
        codes.groupBy("turn", "block")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > subtree_rows)
        .select("turn", "block", F.least(F.ceil(F.log2(F.col("n") / subtree_rows)), F.lit(12)).cast("int").alias("levels"))
    )
    nodes = codes.join(large, ["turn", "block"], "left").withColumn("levels", F.coalesce("levels", F.lit(0)))
    nodes = nodes.withColumn("node", F.expr(f"shiftrightunsigned(code, {64 - width} - levels) & (shiftleft(1L, levels) - 1)"))
    others = F.expr(f"filter(sequence(0L, shiftleft(1L, levels) - 1), x -> bit_count(x ^ node) <= {max_bits})")
    tasks = nodes.withColumn("other", F.explode(others)).select(
        "id", "code", "turn", "block", "levels", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high")
    )

    subtree = ["turn", "block", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtrees in whole_subtrees(batches, subtree, TOGETHER_ROWS):
            yield link_subtrees(subtrees)

    def link_subtrees(subtrees: pa.Table) -> pa.RecordBatch:
        names = ("id", "code", "turn", "block", "levels", "low", "high")
        id_, code, turn, block, levels, low, high = (subtrees.column(n).to_numpy() for n in names)
        code = code.view(np.uint64)
        order = np.lexsort((code, high, low, block, turn))
        id_, code, turn, block, levels, low, high = (x[order] for x in (id_, code, turn, block, levels, low, high))
        labels = np.arange(len(code))
        new = (np.diff(turn) != 0) | (np.diff(block) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        start = np.concatenate([[0], np.flatnonzero(new) + 1])
        end = np.append(start[1:], len(code))
        for depth in np.unique(levels[start]):
            at = np.flatnonzero(levels[start] == depth)
            a, b_end = start[at], end[at]
            node = (code >> np.uint64(64 - width - depth)) & np.uint64((1 << int(depth)) - 1)
            lower = np.concatenate([[0], np.cumsum(node == low.view(np.uint64))])
            same = low[a] == high[a]
            a_end = np.where(same, b_end, a + lower[b_end] - lower[a])
            pairs = np.stack([a, a_end, np.where(same, a, a_end), b_end, np.bitwise_count(low[a] ^ high[a])], 1)
            pairs = pairs[(pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2])]
            for i, j in near_pairs(code, pairs, width + int(depth), max_bits):
                labels = merge_labels(labels, i, j)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(id_[linked]), pa.array(id_[labels[linked]])], ["a", "b"])

    return tasks.repartition(*subtree).sortWithinPartitions(*subtree).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = RUN_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's doc_id, fingerprint bits and ``component_id``, the smallest doc_id reachable over links."""
    prints = saved(fingerprints(docs, words), "fingerprints")
    classes = saved(
        prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")), "fingerprint-classes"
    )
    groups = connected_components(fingerprint_links(classes, max_bits)).withColumnRenamed("id", "member")
    labelled = saved(
        classes.join(groups, F.col("id") == F.col("member"), "left").select("bits", F.coalesce("component", "id").alias("component_id")),
        "fingerprint-groups",
    )
    return prints.join(labelled, "bits", "left").select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, words: int = RUN_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id.

    Repeated rows of one doc_id count as copies; rows without doc_id all stay.
    """
    first = near_duplicates(docs, words, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
