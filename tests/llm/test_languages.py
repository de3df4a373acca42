"""Language identification against brute force and on held-out texts, all made up for the tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from cantera.llm import languages

TEXTS = ["▁", "a", "b", "▁a", "ab", "ba", "▁ab", "abb", "c"]


def every_segmentation(word):
    """All ways to cut the word into known pieces, or single characters where these aren't known."""
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        parts, last = [], 0
        for at, cut in enumerate([*cuts, True], 1):
            if cut:
                parts.append(word[last:at])
                last = at
        if all(p in TEXTS or len(p) == 1 for p in parts):
            yield [TEXTS.index(p) if p in TEXTS else len(TEXTS) for p in parts]


def test_probabilities_and_counts_sum_over_all_segmentations():
    pieces = languages.Pieces.build(TEXTS)
    rng = np.random.default_rng(1)
    chances = rng.random((pieces.count, 2)) / 10
    words = np.array(["ab", "abba", "b", "cxab", "abbabb", "ñ", "ba"])
    got = languages.log_probabilities(pieces, chances, words)
    times, language = np.arange(1, 8), np.arange(7) % 2
    counts = languages.expected_counts(pieces, chances[:, 0], words, times, language, 2)
    want = np.zeros_like(counts)
    for i, word in enumerate(words):
        ways = list(every_segmentation("▁" + word))
        products = np.array([np.prod(chances[way], axis=0) for way in ways])
        assert np.allclose(got[i], np.log(products.sum(axis=0)))
        for way, product in zip(ways, products[:, 0], strict=True):
            for piece in way:
                want[piece, language[i]] += times[i] * product / products[:, 0].sum()
    assert np.allclose(counts, want)


def test_long_words_stay_in_range():
    pieces = languages.Pieces.build(TEXTS)
    chances = np.full((pieces.count, 1), 3e-9)
    assert math.isfinite(languages.log_probabilities(pieces, chances, np.array(["ñ" * languages.LONGEST]))[0, 0])


def made_up(rng, syllables):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    kinds = {"one": ["ka", "to", "mi", "shi", "ra"], "two": ["the", "ing", "er", "st", "on"], "three": ["ção", "lh", "os", "em", "a"]}
    texts = [(i, made_up(rng, kinds[lang]), lang) for i, lang in enumerate(rng.choices(list(kinds), [9, 3, 1], k=400))]
    odd = [(900, None, "one"), (901, "", "two"), (902, " 12 -- ½ ² \n", "one"), (903, "THE INGER " * 50_000, "two"), (904, "toto" * 5_000, None)]
    return texts + odd + texts[:3] + [(None, "stering on the", None)]


def test_held_out_texts_get_their_language(spark, rows, tmp_path):
    table = [(i, text, lang, "x", "y") for i, text, lang in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, word string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    result = languages.predict_document_languages(spark, str(tmp_path)).collect()
    assert len(result) == len(rows) and all(0 <= r.score <= 1 for r in result)
    found = {r.doc_id: r.lang_pred for r in result}
    known = {i: lang for i, _, lang in rows if i is not None and i < 900}
    held = [r.doc_id for r in result if r.held_out and r.doc_id in known]
    assert len(held) > 50 and sum(found[i] == known[i] for i in held) >= 0.98 * len(held)
    assert [found[i] for i in (900, 901, 902)] == ["und"] * 3 and found[903] == "two" and found[904] == "one" and found[None] == "two"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("some words", None), (None, "en")], "text string, lang string")
    assert languages.learn_languages(docs) is None
    result = docs.select(languages.language_column(spark, None, "text").alias("found")).collect()
    assert {(r.found.lang_pred, r.found.score) for r in result} == {("und", 0.0)}
