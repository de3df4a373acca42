"""Encode texts with a compiled lexicon of frequent words, and decode them again.

The most frequent words of the corpus are compiled, with their token ids, into a
minimal acyclic automaton: words share beginnings and endings, and the numbers on the
way through it add up to a word's place in the table of ids. Tasks map the automaton
into memory. Words that it lacks are merged exactly, so the lexicon changes the speed
and never the ids. Decoding joins the tokens' bytes.

Defined results for odd rows: a null text is empty, with no ids; repeated rows are
encoded each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.byte_bpe import Vocabulary, default_vocabulary
from cantera.llm.tables import read_table, saved

LEXICON_WORDS = 32_768
LONGEST_WORD = 40
BATCH_TEXTS = 250
REMEMBERED = 300_000

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Lexicon:
    """A minimal acyclic automaton over bytes, with a list of token ids for each word.

    ``steps`` holds state * 256 + byte of each transition, in order; ``targets`` and
    ``skips`` belong to them. A word's number is the sum of the skips on its way.
    """

    FIELDS = ("steps", "targets", "skips", "final", "offsets", "ids")

    def __init__(self, arrays: list[np.ndarray]):
        self.steps, self.targets, self.skips, self.final, self.offsets, self.ids = arrays

    @classmethod
    def compile(cls, words: list[bytes], vocabulary: Vocabulary) -> Lexicon:
        words = sorted(set(words))
        states: dict[tuple, int] = {}
        sizes: list[int] = []

        def state(start: int, end: int, depth: int) -> int:
            """The state whose endings are those of words[start:end] after ``depth`` bytes."""
            final = start < end and len(words[start]) == depth
            ways, at = [], start + final
            for byte, group in groupby(range(at, end), key=lambda i: words[i][depth]):
                upto = at + sum(1 for _ in group)
                ways.append((byte, state(at, upto, depth + 1)))
                at = upto
            key = (final, *ways)
            if key not in states:
                states[key] = len(sizes)
                sizes.append(final + sum(sizes[to] for _, to in ways))
            return states[key]

        root = state(0, len(words), 0)
        rows = []
        for (final, *ways), number in states.items():
            skip = int(final)
            for byte, to in ways:
                rows.append((number * 256 + byte, to, skip))
                skip += sizes[to]
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        ids, counts = vocabulary.merge(words)
        final = np.array([root, *(key[0] for key in states)], np.int64)
        return cls([*table.T, final, np.concatenate([[0], np.cumsum(counts)]), ids])

    def to_bytes(self) -> bytes:
        arrays = [getattr(self, name) for name in self.FIELDS]
        return np.concatenate([[len(a) for a in arrays], *arrays]).astype(np.int64).tobytes()

    @classmethod
    def map(cls, content: bytes) -> Lexicon:
        """Map the content into memory from a file that no longer has a name, so nothing is left behind."""
        handle, path = tempfile.mkstemp(prefix="lexicon-")
        with os.fdopen(handle, "wb") as file:
            file.write(content)
        mapped = np.memmap(path, np.int64, mode="r")
        os.unlink(path)
        n = len(cls.FIELDS)
        return cls(np.split(mapped[n:], np.cumsum(mapped[: n - 1])))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words go through the automaton together."""
        sizes = np.array([len(w) for w in words], np.int64)
        starts, text = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words), np.uint8)
        state, number = np.full(len(words), self.final[0]), np.zeros(len(words), np.int64)
        alive = np.flatnonzero((sizes > 0) & (len(self.steps) > 0))
        number[sizes == 0] = -1
        if not len(self.steps):
            number[:] = -1
        depth = 0
        while len(alive):
            step = state[alive] * 256 + text[starts[alive] + depth]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            found = self.steps[at] == step
            number[alive[~found]] = -1
            alive, at = alive[found], at[found]
            number[alive] += self.skips[at]
            state[alive] = self.targets[at]
            depth += 1
            ended = sizes[alive] == depth
            last = alive[ended]
            number[last[self.final[1 + state[last]] == 0]] = -1
            alive = alive[~ended]
        return number

    def encode(self, words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
        """The ids of each word as packed 32-bit numbers."""
        numbers = self.find(words)
        packed = [self.ids[self.offsets[n] : self.offsets[n + 1]].astype(np.int32).tobytes() if n >= 0 else b"" for n in numbers.tolist()]
        unseen = np.flatnonzero(numbers < 0).tolist()
        ids, counts = vocabulary.merge([words[i] for i in unseen])
        merged, ends = ids.astype(np.int32).tobytes(), (np.cumsum(counts) * 4).tolist()
        for i, start, end in zip(unseen, [0, *ends], ends, strict=False):
            packed[i] = merged[start:end]
        return packed


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The corpus's most frequent words between spaces, at most ``limit``.

    Words are first counted by how frequent they are, in steps of a sixteenth of a doubling:
    the least frequent step that still fits is the last one taken, so that only the chosen
    words reach the driver.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    counts = saved(words.groupBy("word").count().where("count > 1").withColumn("step", F.floor(F.log2("count") * 16)), "word-counts")
    lowest, taken = None, 0
    for row in counts.groupBy("step").agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        taken += row.n
        if taken > limit:
            break
        lowest = row.step
    return [] if lowest is None else [row.word for row in counts.where(F.col("step") >= lowest).select("word").collect()]


def encoder(docs: DataFrame, vocabulary: str | None = None, lexicon_words: int = LEXICON_WORDS) -> Step:
    """What turns batches of doc_id and text into batches of doc_id and token ``ids``, with a lexicon of the documents' words."""
    context = docs.sparkSession.sparkContext
    vocab = Vocabulary.read(vocabulary or default_vocabulary())
    frequent = {t for w in frequent_words(docs, lexicon_words) for t in vocab.pre_tokens(" " + w) if t not in vocab.special}
    compiled = context.broadcast(Lexicon.compile([t.encode() for t in frequent], vocab).to_bytes())
    known = context.broadcast(vocab)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, lexicon, packed = known.value, Lexicon.map(compiled.value), {}
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                split = [vocab.pre_tokens(t or "") for t in part.column(1).to_pylist()]
                if len(packed) > REMEMBERED:
                    packed = {}
                if not packed:
                    packed = {t: np.int32(i).tobytes() for t, i in vocab.special.items()}
                new = list(set().union(*split).difference(packed))
                packed.update(zip(new, lexicon.encode([t.encode() for t in new], vocab), strict=True))
                rows = [b"".join(map(packed.__getitem__, s)) for s in split]
                offsets = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return apply


def decoder(spark: SparkSession, vocabulary: str | None = None) -> Step:
    """What adds the ``decoded`` text to batches of doc_id and ids."""
    known = spark.sparkContext.broadcast(Vocabulary.read(vocabulary or default_vocabulary()).token_bytes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = known.value.__getitem__
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                rows = part.column(1)
                ids, ends = rows.flatten().to_numpy(zero_copy_only=False), np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))
                texts = [b"".join(map(token, row.tolist())).decode("utf-8", "replace") for row in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays([part.column(0), rows, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return apply


def encode(docs: DataFrame, vocabulary: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Each row's doc_id and token ``ids``."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encoder(docs, vocabulary, lexicon_words), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add the ``decoded`` text to rows of doc_id and ids."""
    return encoded.select("doc_id", "ids").mapInArrow(decoder(encoded.sparkSession, vocabulary), "doc_id long, ids array<int>, decoded string")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all rows: the ``ids``, how many they are, and digests of them and of the decoded text.

    Both steps run in the same Python process, as a second one for each task takes much memory.
    """
    to_ids, to_text = encoder(docs, vocabulary), decoder(docs.sparkSession, vocabulary)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(lambda batches: to_text(to_ids(batches)), "doc_id long, ids array<int>, decoded string").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    return token_digests(read_table(spark, folder, "documents"))
