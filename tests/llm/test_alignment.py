"""Alignment of two vocabularies' tokens against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cantera.llm import alignment
from cantera.llm.byte_bpe import byte_characters, default_vocabulary
from cantera.llm.languages import default_pieces


def spans(ids, token_bytes):
    at, result = 0, []
    for i in ids:
        result.append((i, at, at + len(token_bytes[i])))
        at = result[-1][2]
    return result


@pytest.fixture(scope="module")
def libraries():
    """Encoders of both libraries over whole texts, as functions from a text to (id, from, to) in bytes."""
    a = Tokenizer.from_file(default_vocabulary())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=default_pieces())
    chars = byte_characters()
    bytes_a = {i: bytes(chars.get(c, 63) for c in t) for t, i in a.get_vocab().items()}
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]

    def encode(text):
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        exact = all(b"".join(t[i] for i in side) == (" " + text).encode() for side, t in zip(ids, (bytes_a, bytes_b), strict=True)) if text else False
        return (spans(ids[0], bytes_a), spans(ids[1], bytes_b)) if exact else ([], [])

    return encode


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    alphabet = "abcdefghij etaoin  \n\tÉñß漢字😀🏳️‍🌈.,'’​09½²_|<>\x00ẞיִᲀ\U0001e030"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(300)]
    texts += ["Don't stop  believing ", " ", "  ", "a ", " a", "<|endoftext|> and </s><s>", "a▁b", "\n\n\n", "don't" * 4000, "x" * 5000, "", None]
    return [*enumerate(texts), (0, texts[0]), (None, "no id")]


def groups_of(a, b):
    """Groups by walking along both sides' ends."""
    cuts = {end for _, _, end in a} & {end for _, _, end in b}
    parts, start = [], 0
    for cut in sorted(cuts):
        parts.append("|".join(",".join(str(i) for i, _, end in side if start < end <= cut) for side in (a, b)))
        start = cut
    return ";".join(parts)


def test_digests_equal_brute_force(spark, rows, libraries, tmp_path):
    table = [(i, t, "x", "y") for i, t in rows]
    spark.createDataFrame(table, "doc_id long, text string, pairs string, block string").write.parquet(f"{tmp_path}/documents.parquet")
    want, links, counts = {}, {}, Counter()
    for i, text in rows:
        a, b = libraries(text)
        links[i] = [(x, y) for x, _, end in a for y, _, other in b if end == other] if len(a) < 1000 else [(x, {e: y for y, _, e in b}[end]) for x, _, end in a if end in {e for _, _, e in b}]
        counts.update(links[i])
        want[i] = (len(a), len(b), hashlib.sha256(groups_of(a, b).encode()).hexdigest() if a else "")
    best = defaultdict(int)
    for (_, piece), count in counts.items():
        best[piece] = max(best[piece], count)
    result = alignment.align_documents(spark, str(tmp_path)).collect()
    assert len(result) == len(rows)
    for r in result:
        assert (r.n_a, r.n_b, r.groups_sha256) == want[r.doc_id], rows[r.doc_id or 0]
        assert r.n_groups == r.n_links == len(links[r.doc_id])
        assert r.count_sum == sum(counts[p] for p in links[r.doc_id])
        assert r.n_best == sum(counts[p] == best[p[1]] for p in links[r.doc_id])


def test_overlaps_are_all_pairs_that_share_bytes(spark, rows, libraries):
    docs = spark.createDataFrame([r for r in rows if len(r[1] or "") < 1000], "doc_id long, text string")
    texts = {i: t for i, t in rows}
    for r in alignment.align_tokens(docs).collect():
        a, b = libraries(texts[r.doc_id])
        assert (r.a, r.b) == ([i for i, _, _ in a], [i for i, _, _ in b])
        shared = [(x, y) for x, (_, s, e) in enumerate(a) for y, (_, t, f) in enumerate(b) if s < f and t < e]
        assert [tuple(p) for p in r.overlaps] == shared
        assert [tuple(p) for p in r.links] == [(x, y) for x, y in shared if a[x][2] == b[y][2]]


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert alignment.align_documents(spark, str(tmp_path)).collect() == []
