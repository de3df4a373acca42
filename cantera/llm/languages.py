"""Tell the language of texts by the pieces that their words are made of.

The pieces are a fixed public vocabulary; each language has a probability for each. A
word's probability in a language is the sum over all ways to put it together from
pieces (the forward algorithm), and a text's that of all its words. Learning counts every
word of the training texts, once per language, and shares a word's count among its pieces
by how probable each of its segmentations is.

Words are runs of letters, in lower case; a run of more than LONGEST letters, as scripts
without spaces have, is read in parts of that length. Defined results for odd rows: a
text that is null or has no letter is ``und`` with score 0, and so is every text if there
is nothing to learn from; repeated rows count each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.tables import read_table, saved

PIECES_FILE = "piece_bpe_32k.model"
UNKNOWN_LANGUAGE = "und"
LONGEST = 48
WORDS = rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{LONGEST - 1}}}"
#: Marks the beginning of a word, in the vocabulary and here.
START = "▁"
#: Probabilities are multiplied by this for each character of a piece, so that those of long words stay in range.
TILT = 1024.0
#: A language's pieces are mixed with those of all languages: as if seen so often, and with at least this share.
SEEN, SHARE = 1000.0, 0.01
#: Share of words that any text may have from another language, so that a quotation doesn't decide.
FOREIGN = 0.05
#: Texts whose words are added up together.
BLOCK_TEXTS = 500


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def words_column(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0))


@dataclass(frozen=True)
class Pieces:
    """A vocabulary as a tree of characters: ``steps`` are sorted (node, character) keys, ``nodes``
    what they lead to, and ``piece`` the number of the piece that ends at a node, or -1.

    The last piece number stands for any single character that isn't a piece of its own.
    """

    steps: np.ndarray
    nodes: np.ndarray
    piece: np.ndarray
    count: int

    @classmethod
    def read(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        texts = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)]
        return cls.build([t for t in texts if t == t.lower() and START not in t[1:]])

    @classmethod
    def build(cls, texts: list[str]) -> Pieces:
        tree: dict[int, int] = {}
        ends: dict[int, int] = {}
        for number, text in enumerate(texts):
            node = 0
            for char in text:
                node = tree.setdefault(node << 21 | ord(char), len(tree) + 1)
            ends[node] = number
        piece = np.full(len(tree) + 1, -1)
        piece[list(ends)] = list(ends.values())
        steps = np.array(sorted(tree), np.int64)
        return cls(steps, np.array([tree[s] for s in steps.tolist()], np.int64), piece, len(texts) + 1)

    def places(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in equally long words (rows of characters): from, to, the words that have one there, which."""
        length = codes.shape[1]
        for start in range(length):
            words, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
            for end in range(start + 1, length + 1):
                step = node << 21 | codes[words, end - 1]
                at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                known = self.steps[at] == step
                words, node = words[known], self.nodes[at[known]]
                piece = self.piece[node]
                found = piece >= 0
                if end == start + 1:
                    alone = np.full(len(codes), self.count - 1)
                    alone[words[found]] = piece[found]
                    yield start, end, np.arange(len(codes)), alone
                elif found.any():
                    yield start, end, words[found], piece[found]
                if not len(words):
                    break


def by_length(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: which they are, and their characters, the start mark first."""
    sizes = np.char.str_len(words)
    for size in np.unique(sizes):
        which = np.flatnonzero(sizes == size)
        codes = words[which].astype(f"U{size}").view(np.uint32).reshape(len(which), size)
        yield which, np.column_stack([np.full(len(which), ord(START)), codes]).astype(np.int64)


def log_probabilities(pieces: Pieces, chances: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Logarithm of each word's probability in each language, summed over all segmentations.

    ``chances`` has a row for each piece and a column for each language.
    """
    result = np.zeros((len(words), chances.shape[1]))
    for which, codes in by_length(words):
        forward = np.zeros((codes.shape[1] + 1, len(which), chances.shape[1]))
        forward[0] = 1
        for start, end, rows, piece in pieces.places(codes):
            forward[end][rows] += forward[start][rows] * chances[piece] * TILT ** (end - start)
        result[which] = np.log(forward[-1]) - codes.shape[1] * np.log(TILT)
    return result


def expected_counts(pieces: Pieces, chances: np.ndarray, words: np.ndarray, times: np.ndarray, language: np.ndarray, languages: int) -> np.ndarray:
    """How often each piece is expected in words seen ``times`` times, per language."""
    result = np.zeros((len(chances), languages))
    for which, codes in by_length(words):
        forward = np.zeros((codes.shape[1] + 1, len(which)))
        forward[0] = 1
        backward = forward[::-1].copy()
        places = [(start, end, rows, piece, chances[piece] * TILT ** (end - start)) for start, end, rows, piece in pieces.places(codes)]
        for start, end, rows, _, chance in places:
            forward[end][rows] += forward[start][rows] * chance
        for start, end, rows, piece, chance in reversed(places):
            onward = chance * backward[end][rows]
            backward[start][rows] += onward
            share = forward[start][rows] * onward / forward[-1][rows]
            np.add.at(result, (piece, language[which[rows]]), share * times[which[rows]])
    return result


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities by language (a column each), and how common each language is."""

    pieces: Pieces
    languages: list[str]
    chances: np.ndarray
    common: np.ndarray

    def predict(self, texts: pa.ListArray) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text, given as a list of words."""
        coded = texts.flatten().dictionary_encode()
        known = log_probabilities(self.pieces, self.chances, np.array(coded.dictionary.to_pylist(), str))
        foreign = np.logaddexp.reduce(known, axis=1, keepdims=True) - np.log(len(self.languages))
        known = np.logaddexp(known + np.log(1 - FOREIGN), foreign + np.log(FOREIGN))
        number = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        names, scores = [], []
        for at in range(0, len(texts), BLOCK_TEXTS):
            last = ends[at : at + BLOCK_TEXTS]
            first = np.append(ends[at - 1] if at else 0, last[:-1])
            sums = np.zeros((len(last), len(self.languages)))
            full = last > first
            if full.any():
                sums[full] = np.add.reduceat(known[number[first[0] : last[-1]]], (first - first[0])[full])
            sums += np.log(self.common)
            best = sums.argmax(axis=1)
            chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            names += [self.languages[b] if f else UNKNOWN_LANGUAGE for b, f in zip(best, full, strict=True)]
            scores.append(np.where(full, chance, 0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def learn_languages(docs: DataFrame, pieces: str | None = None) -> LanguageModel | None:
    """Learn from all rows of ``docs`` (text, lang) that have both; None if there are none.

    What reaches the driver grows with the vocabulary and the number of languages only.
    """
    known = Pieces.read(pieces or default_pieces())
    counts = docs.where("lang is not null").select("lang", F.explode(words_column("text")).alias("word")).groupBy("lang", "word").count()
    counts = saved(counts, "words-by-language")
    totals = docs.where("lang is not null and text is not null").groupBy("lang").count().orderBy("lang").collect()
    if not totals:
        return None
    languages = [r.lang for r in totals]
    number = {name: i for i, name in enumerate(languages)}
    # the vocabulary lists frequent pieces first, which is enough to weigh segmentations
    first_guess = 1 / np.arange(10, known.count + 10)
    shared = docs.sparkSession.sparkContext.broadcast((known, first_guess / first_guess.sum(), number))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chances, number = shared.value
        total = np.zeros((known.count, len(number)))
        for batch in batches:
            language = np.array([number.get(name, -1) for name in batch.column(0).to_pylist()], np.int64)
            words, times = np.array(batch.column(1).to_pylist(), str), batch.column(2).to_numpy()
            total += expected_counts(known, chances, words, times, language, len(number))
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])], ["piece", "language", "times"])

    sums = counts.mapInArrow(add_up, "piece long, language long, times double").groupBy("piece", "language").agg(F.sum("times").alias("times"))
    seen = np.zeros((known.count, len(languages)))
    for r in sums.collect():
        seen[r.piece, r.language] = r.times
    everywhere = (seen.sum(axis=1, keepdims=True) + 1e-9) / (seen.sum() + known.count * 1e-9)
    everywhere = (1 - SHARE) * everywhere + SHARE / known.count
    chances = (1 - SHARE) * (seen + SEEN * everywhere) / (seen.sum(axis=0) + SEEN) + SHARE * everywhere
    common = np.array([r["count"] for r in totals], float)
    return LanguageModel(known, languages, chances, common / common.sum())


def language_column(spark: SparkSession, model: LanguageModel | None, text: str) -> Column:
    """``lang_pred`` and ``score`` (the language's probability) of each row's text; nothing else goes into them."""
    if model is None:
        return F.struct(F.lit(UNKNOWN_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(words_column(text))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, having learned from the three quarters that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    result = docs.select("doc_id", held_out().alias("held_out"), language_column(spark, model, "text").alias("found"))
    return result.select("doc_id", "held_out", "found.lang_pred", "found.score")
