"""Align the tokens of a byte-level vocabulary (A) with those of a piece vocabulary (B).

Both encode the text with a space before it. Within a batch of texts, each token's start
finds the other side's token that covers it, by document; both directions together are all
pairs of tokens that overlap. Where tokens of both sides end at the same byte, the text can
be cut: the tokens between two cuts form a group, and the two that end there are linked.

Texts are read in blocks. A block numbers the pairs of token ids that its links hold, so
counting pairs over all texts moves each block's distinct pairs, never the links themselves.

Defined results for odd rows: a text that is null or empty, or that a vocabulary can't give
back byte for byte, has no tokens; repeated rows count each; special tokens inside texts are
plain text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.byte_bpe import Vocabulary, default_vocabulary
from cantera.llm.languages import START, default_pieces
from cantera.llm.tables import read_table, saved

#: Characters of the texts that are aligned together, and words that a task remembers before it starts anew.
BLOCK_CHARACTERS = 2_000_000
REMEMBERED = 300_000


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]


class Side:
    """One vocabulary: cuts texts into words that no token crosses, and encodes each new word once."""

    def __init__(self, words: Callable[[str], list[str]], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], token_bytes: list[bytes]):
        self.words, self.encode, self.token_bytes = words, encode, token_bytes
        self.sizes = np.array([len(b) for b in token_bytes])
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.counts, self.exact = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def learn(self, words: list[str]) -> None:
        ids, counts = self.encode(words)
        ends = np.cumsum(counts)
        parts = list(map(self.token_bytes.__getitem__, ids.tolist()))
        exact = [b"".join(parts[end - n : end]) == w.encode() for w, n, end in zip(words, counts.tolist(), ends.tolist(), strict=True)]
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words)), strict=True))
        self.ids, self.counts, self.exact = np.append(self.ids, ids), np.append(self.counts, counts), np.append(self.exact, exact)

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, one after another; how many each has; whether they give the text back."""
        if len(self.number) > REMEMBERED:
            self.forget()
        split = [self.words(t) for t in texts]
        words = list(chain.from_iterable(split))
        if new := list(set(words).difference(self.number)):
            self.learn(new)
        which = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        text = np.repeat(np.arange(len(texts)), [len(s) for s in split])
        ids = ragged(self.ids, (np.cumsum(self.counts) - self.counts)[which], self.counts[which])
        sizes = np.bincount(text, self.counts[which], len(texts)).astype(np.int64)
        return ids, sizes, np.bincount(text, ~self.exact[which], len(texts)) == 0


def byte_side(path: str) -> Side:
    vocabulary = replace(Vocabulary.read(path), special={})
    return Side(vocabulary.pre_tokens, lambda words: vocabulary.merge([w.encode() for w in words]), vocabulary.token_bytes)


def piece_side(path: str) -> Side:
    """The piece vocabulary. No piece has a space after another character, so words begin with their spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(START in name.lstrip(START) for name in names):
        raise ValueError(f"{path} has pieces that cross the beginning of a word")
    space = [model.piece_to_id(START)]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # the library adds the first space itself, except to nothing
        ids = [i if w != " " else space for w, i in zip(words, model.encode([w[1:] for w in words], num_threads=1), strict=True)]
        return np.fromiter(chain.from_iterable(ids), np.int64), np.array([len(i) for i in ids], np.int64)

    token_bytes = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(START, " ").encode() for i, n in enumerate(names)]
    return Side(re.compile(" +[^ ]*").findall, encode, token_bytes)


def covering(these: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each token, the other side's token that covers its start: the last of the document that begins by then."""
    return pd.merge_asof(these, others.rename(columns={"start": "other_start"}), left_on="start", right_on="other_start", by="document")


@dataclass(frozen=True)
class Aligned:
    """A block of texts: token ids of both sides with the tokens per text, and pairs of places.

    ``overlaps`` holds all pairs of tokens that share bytes, ``links`` those that end together, in order.
    """

    a: np.ndarray
    b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    overlaps: np.ndarray
    links: np.ndarray

    def links_of_texts(self) -> np.ndarray:
        """The number of links in each text."""
        return np.diff(np.searchsorted(self.links[0], np.append(0, np.cumsum(self.sizes_a))))

    def groups(self) -> list[str]:
        """Each text's groups: ids of A and B as in ``1,2|3;4|5,6``."""
        parts = np.empty(len(self.a) + len(self.b), object)
        for side, (ids, between, last) in enumerate(((self.a, ",", "|"), (self.b, ",", ";"))):
            ends = np.zeros(len(ids), np.int64)
            ends[self.links[side]] = 1
            group = np.cumsum(ends) - ends
            # before a token come those of its own side, and the other side's up to its group: for B with it
            other = np.append(0, self.links[1 - side] + 1)
            distinct, which = np.unique(ids * 2 + ends, return_inverse=True)
            texts = np.array([f"{i // 2}{last if i % 2 else between}" for i in distinct.tolist()], object)
            parts[np.arange(len(ids)) + other[group + side]] = texts[which]
        ends = np.cumsum(self.sizes_a + self.sizes_b).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends[:-1]], ends, strict=True)]


def align(texts: list[str | None], a: Side, b: Side) -> Aligned:
    spaced = [" " + t if t else "" for t in texts]
    (ids_a, sizes_a, exact_a), (ids_b, sizes_b, exact_b) = a.tokens(spaced), b.tokens(spaced)
    exact = exact_a & exact_b
    ids_a, ids_b = ids_a[np.repeat(exact, sizes_a)], ids_b[np.repeat(exact, sizes_b)]
    sizes_a, sizes_b = sizes_a * exact, sizes_b * exact
    tokens, ends = [], []
    for name, side, ids, sizes in (("a", a, ids_a, sizes_a), ("b", b, ids_b, sizes_b)):
        length = side.sizes[ids]
        ends.append(np.cumsum(length))
        tokens.append(pd.DataFrame({"document": np.repeat(np.arange(len(texts)), sizes), "start": ends[-1] - length, name: np.arange(len(ids))}))
    forth, back = covering(*tokens), covering(*reversed(tokens))
    back = back[back["start"] != back["other_start"]]
    overlaps = np.array([np.append(forth[side], back[side]) for side in "ab"], np.int64)
    links = overlaps[:, ends[0][overlaps[0]] == ends[1][overlaps[1]]]
    return Aligned(ids_a, ids_b, sizes_a, sizes_b, overlaps, links[:, np.argsort(links[0])])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of BLOCK_CHARACTERS at most, or of a single longer text."""
    for batch in batches:
        texts, start, size = batch.column(1).to_pylist(), 0, 0
        for at, text in enumerate(texts):
            size += len(text or "")
            if size > BLOCK_CHARACTERS and at > start:
                yield batch.column(0).slice(start, at - start), texts[start:at]
                start, size = at, len(text or "")
        if texts:
            yield batch.column(0).slice(start), texts[start:]


def align_tokens(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """Both sides' token ids of each text, and the places (from 0) of tokens that overlap and that are linked."""
    paths = vocabulary or default_vocabulary(), pieces or default_pieces()
    pair = "array<struct<a:int,b:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_side(paths[0]), piece_side(paths[1])
        for ids, texts in blocks(batches):
            done = align(texts, a, b)
            ends_a, ends_b = np.cumsum(done.sizes_a), np.cumsum(done.sizes_b)
            columns: list[list] = [[], [], [], []]
            order = np.lexsort(done.overlaps[::-1])
            for n_a, n_b, end_a, end_b in zip(done.sizes_a, done.sizes_b, ends_a, ends_b, strict=True):
                first = np.array([[end_a - n_a], [end_b - n_b]])
                columns[0].append(done.a[end_a - n_a : end_a])
                columns[1].append(done.b[end_b - n_b : end_b])
                for column, pairs in zip(columns[2:], (done.overlaps[:, order], done.links), strict=True):
                    low, high = np.searchsorted(pairs[0], [end_a - n_a, end_a])
                    column.append([{"a": int(x), "b": int(y)} for x, y in (pairs[:, low:high] - first).T])
            kinds = [pa.list_(pa.int32())] * 2 + [pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))] * 2
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], ["doc_id", "a", "b", "overlaps", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, a array<int>, b array<int>, overlaps {pair}, links {pair}")


DIGESTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def aligned_blocks(docs: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """A row for each text with its digests and its ``links``, as numbers of the block's pairs.

    One more row for each block lists these ``pairs`` (A's id times 2^32, plus B's) and how many ``times`` each is linked.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_side(vocabulary), piece_side(pieces)
        for number, (ids, texts) in enumerate(blocks(batches)):
            done = align(texts, a, b)
            pairs, links, times = np.unique(done.a[done.links[0]] << 32 | done.b[done.links[1]], return_inverse=True, return_counts=True)
            n_links = done.links_of_texts()
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in done.groups()]
            block = pa.array([TaskContext.get().partitionId() << 32 | number] * (len(texts) + 1))
            numbers = [pa.array(np.append(n, 0)) for n in (done.sizes_a, done.sizes_b, n_links, n_links)]
            ends = np.append(np.cumsum(n_links), len(links))
            linked = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(links, pa.int32()))
            nothing = [None] * len(texts)
            lists = [pa.array([*nothing, column], pa.list_(pa.int64())) for column in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [block, pa.array([*ids.to_pylist(), None], pa.int64()), *numbers, pa.array([*digests, None]), linked, *lists],
                ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "pairs", "times"],
            )

    schema = f"block long, {DIGESTS}, links array<int>, pairs array<long>, times array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def pair_counts(listed: DataFrame) -> DataFrame:
    """For each block's pairs (block, place, pair, times): the links that hold the pair anywhere, and whether its B id has none more frequent."""
    counts = listed.groupBy("pair").agg(F.sum("times").alias("count"))
    piece = F.col("pair").bitwiseAND(2**32 - 1)
    highest = counts.groupBy(piece.alias("piece")).agg(F.max("count").alias("highest"))
    judged = counts.join(highest, piece == F.col("piece")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    return listed.join(judged, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")


def with_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add to each text of a block how many links are their B id's best, and the sum of their counts."""
    place = counts["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = counts["count"].to_numpy(), counts["best"].to_numpy()
    links = texts["links"].combine_chunks()
    which = links.flatten().to_numpy()
    ends = np.cumsum(links.value_lengths().to_numpy())
    sums = [np.diff(np.append(0, np.append(0, np.cumsum(values[which]))[ends])) for values in (best, count)]
    return texts.drop_columns(["block", "links"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's alignment, and how usual its links are in all documents."""
    rows = saved(aligned_blocks(read_table(spark, folder, "documents"), default_vocabulary(), default_pieces()), "aligned-blocks")
    listed = rows.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "of"))
    counts = pair_counts(listed.select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.times").alias("times")))
    texts = rows.where("groups_sha256 is not null").drop("pairs", "times")
    result = texts.groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(with_counts, f"{DIGESTS}, n_best long, count_sum long")
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
