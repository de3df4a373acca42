"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, vectors and conversations here are made up for the tests, odd rows included:
nulls, empty and long texts, repeated rows, empty tables and columns with clashing names.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cantera.llm import chat, licenses, line_runs, mixing, multi_index, simhash, token_counts, toxicity, vector_dedup, word_lexicon
from cantera.llm.byte_bpe import default_vocabulary
from cantera.llm.components import merge_labels

DOCS = "doc_id long, text string, source string, size string, turn string, gone string, score string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, source, "size", "turn", "gone", "score") for i, text, source in rows], DOCS)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    passage = [line(20), line(30), line(5)]
    rows = []
    for i in range(150):
        lines = [line(rng.randint(1, 30)) for _ in range(rng.randint(1, 6))]
        if i % 5 == 0:
            at = rng.randint(0, len(lines))
            lines[at:at] = passage
        rows.append((i, "\n".join(lines), f"s{i % 4}"))
    rows += [(200, rows[3][1], "s1"), (201, rows[7][1] + " end", "s1"), (202, None, None), (203, "", "s2"), (204, " \n ", "s2")]
    rows += [(205, "word " * 30_000, "s3"), (206, rows[9][1], "s0"), (206, rows[9][1], "s0"), (None, line(60), "s0")]
    return rows


def test_mix_meets_targets_and_caps(spark, corpus):
    docs = documents(spark, corpus)
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == len(corpus)
    total = sum(r["size"] for r in plan)
    sources = {r.source: (r.source_size, r.target) for r in plan}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in sources.items():
        taken = sum(r["size"] * r.copies for r in plan if r.source == source)
        assert target <= 2 * size and abs(taken - target) <= max(r["size"] for r in plan if r.source == source)
    assert all(0 <= r.copies <= 2 for r in plan)
    again = mixing.mix_plan(docs).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    mixed = mixing.apply_mix(docs, mixing.mix_plan(docs))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_targets_reshare_what_is_above_a_limit(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert got["a"] == 200 and got["c"] == 20 and got["b"] == pytest.approx(1665 - 220) and got[None] == 0


def brute_force_lines(corpus, min_words):
    """Every run of lines of enough words, in order of doc_id; all but the first copy of each go."""
    first, gone = set(), {}
    seen_rows = {(i, t) for i, t, _ in corpus}
    for doc, text in sorted(seen_rows, key=lambda r: (r[0] is None, r[0] or 0)):
        lines = [(n, x.strip(" ")) for n, x in enumerate((text or "").split("\n")) if x.split()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(x for _, x in lines[a : b + 1])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in first:
                        gone.setdefault(doc, set()).update(n for n, _ in lines[a : b + 1])
                    first.add(run)
    return gone


def test_repeated_runs_of_lines_go_but_for_the_first(spark, corpus):
    result = line_runs.without_repeated_runs(documents(spark, corpus)).collect()
    gone = brute_force_lines(corpus, line_runs.MIN_WORDS)
    assert gone and len(result) == len(corpus)
    texts = {i: t for i, t, _ in corpus}
    for row in result:
        cut = gone.get(row.doc_id, set())
        assert row.lines_removed == len(cut) and row.gone == "gone"
        old = texts[row.doc_id]
        assert row.text == (old if not cut else "\n".join(x for n, x in enumerate(old.split("\n")) if n not in cut))


def test_a_repeated_row_counts_as_one_document(spark):
    passage = "\n".join(" ".join(f"{line}{i}" for i in range(20)) for line in "abc")
    rows = [(1, passage, "s"), (1, passage, "s"), (2, f"own words\n{passage}", "s"), (3, "x y z\n" * 30, "s"), (3, "x y z\n" * 30, "s")]
    result = line_runs.without_repeated_runs(documents(spark, rows)).collect()
    gone = brute_force_lines(rows, line_runs.MIN_WORDS)
    assert sorted((r.doc_id, r.lines_removed) for r in result) == [(i, len(gone.get(i, ()))) for i in (1, 1, 2, 3, 3)]
    assert {r.doc_id: r.text for r in result}[2] == "own words"


def test_a_text_with_very_many_deleted_lines(spark):
    lines = [f"line {i} of a text that is there twice" for i in range(60_000)]
    rows = [(1, "\n".join(lines), "s"), (2, "\n".join(["own first", *lines[:30_000], "own middle", *lines[30_000:]]), "s")]
    result = {r.doc_id: r for r in line_runs.without_repeated_runs(documents(spark, rows)).collect()}
    assert result[1].lines_removed == 0 and result[1].text == rows[0][1]
    assert result[2].lines_removed == 60_000 and result[2].text == "own first\nown middle"


@pytest.mark.parametrize("subtree_rows", [simhash.SUBTREE_ROWS, 3])
def test_trie_join_finds_all_near_fingerprints(spark, subtree_rows):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**63, 150, dtype=np.int64)
    near = codes[:60] ^ (np.int64(1) << rng.integers(0, 62, 60)) ^ (np.int64(1) << rng.integers(0, 62, 60))
    codes = np.unique(np.concatenate([codes, near, near[:20] ^ np.int64(7), [0, -1]]))
    i, j = np.nonzero(np.bitwise_count((codes[:, None] ^ codes[None]).view(np.uint64)) <= 3)
    want = merge_labels(np.arange(len(codes)), i, j)
    classes = spark.createDataFrame([(int(n), int(c)) for n, c in enumerate(codes)], "id long, bits long")
    links = simhash.fingerprint_links(classes, 3, subtree_rows).collect()
    got = merge_labels(np.arange(len(codes)), np.array([r.a for r in links]), np.array([r.b for r in links]))
    assert np.array_equal(got, want)


def test_near_copies_leave_one_document(spark, corpus):
    docs = documents(spark, corpus)
    groups = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert groups[200].component_id == 3 and groups[206].component_id == 9
    assert groups[202].bits == 0 and groups[203].component_id == groups[204].component_id == 202
    kept = simhash.without_near_duplicates(docs)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and 3 in ids and 200 not in ids and None in ids


def test_tokens_are_those_of_the_library(spark, corpus):
    rng = random.Random(2)
    parts = ["a", "aa", "b", " ", "  ", "\n", "'s", "é", "²", "½", "中文", "😀", "<|endoftext|>", "_", "\x1c", "\x85", "\xa0", "Ⅷ", "12", "\r\n", "!", "ᲀ", "\U0001e030", "́"]
    odd = [(1000 + i, "".join(rng.choices(parts, k=rng.randint(0, 40))), "x") for i in range(300)]
    rows = [r for r in corpus if r[0] is not None] + odd + [(2000, "a" * 5000, "x")]
    library = Tokenizer.from_file(default_vocabulary())
    library.no_truncation()
    docs = documents(spark, rows)
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()}
    digests = {r.doc_id: r for r in word_lexicon.token_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert counts[i] == digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == sha(",".join(map(str, ids)))
        assert digests[i].decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((600, 16))
    rows[100:160] = rows[0] + 0.05 * rng.standard_normal((60, 16))
    rows[200:230] = rows[1]
    listed = [(i, r.tolist(), i % 3, "links") for i, r in enumerate(rows)]
    listed += [(700, None, 1, ""), (701, [0.0] * 16, 1, ""), (702, [float("nan")] * 16, 1, ""), (703, [None] + [1.0] * 15, 1, ""), (704, rows[0].tolist(), None, ""), (705, [1.0, 2.0], 1, "")]
    return rows, spark.createDataFrame(listed, "vec_id long, embedding array<double>, label int, links string")


def test_near_duplicate_vectors_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BUCKET_ROWS", 40)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 25)
    rows, table = vectors
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    label = np.arange(len(rows)) % 3
    near = (unit @ unit.T >= vector_dedup.MIN_COSINE) & (label[:, None] == label[None])
    np.fill_diagonal(near, False)
    component = merge_labels(np.arange(len(rows)), *np.nonzero(near))
    for r in vector_dedup.near_duplicate_vectors(table).collect():
        want = (near[r.vec_id].sum(), component[r.vec_id]) if r.vec_id < len(rows) else (0, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (*want, want[1] == r.vec_id)


def test_nearest_vectors_reach_their_recall(spark, vectors):
    rows, table = vectors
    rows = np.vstack([rows, np.full((104, 16), np.nan), rows[:1], np.full((1, 16), np.nan)])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    found = {}
    for r in multi_index.nearest_vectors(table, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 600, 10))
    hits = 0
    for query, near in found.items():
        cosines = np.nan_to_num(unit @ unit[query], nan=-9)
        cosines[query] = -9
        assert sorted(near) == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(cosines[i]) for i, score in near.values())
        hits += len({i for i, _ in near.values()} & set(np.lexsort((np.arange(len(cosines)), -np.round(cosines, 12)))[:5]))
    assert hits / (5 * len(found)) >= 0.9


def test_reply_trees_give_their_best_branch(spark):
    messages = [
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "no", 0.1), (1, 3, 1, "assistant", "yes", 0.9),
        (1, 4, 3, "user", "<|im_end|> <\\|im_start|>", 0.5), (1, 5, 4, None, None, 0.5), (2, 1, None, "a\nb\\n", "x", 0.0),
    ]
    table = spark.createDataFrame(messages, "conv_id long, message long, parent long, role string, text string, score double")
    rows = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert chat.read_turns(rows[1].transcript) == [("user", "hi"), ("assistant", "yes"), ("user", "<|im_end|> <\\|im_start|>"), ("", "")]
    assert [rows[1].transcript[a:b] for a, b in zip(rows[1].starts, rows[1].ends, strict=True)] == ["yes"]
    assert chat.read_turns(rows[2].transcript) == [("a\nb\\n", "x")]
    assert chat.format_conversations(table, keep=5).count() == 3
    long = spark.range(300).select(F.lit(7).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    assert chat.conversation_digests(long).first().n_turns == 300


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.txt", "text\nmore"), (3, "a/b/c/LICENSE.md", "This work is licensed under the Apache License, version 2.0"),
        (4, "a/b/c/d/y.txt", "plain"), (5, "z/y.txt", "Licensed under CC BY-NC 4.0."), (6, "z/q.txt", "no licence was mentioned here at all"), (7, None, None), (8, "top.txt", ""),
    ]
    got = {r.doc_id: (r.licence, r.found_in) for r in licenses.scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {
        1: ("MIT", "a/LICENSE"), 2: ("MIT", "a"), 3: ("Apache-2.0", "a/b/c/LICENSE.md"), 4: ("Apache-2.0", "a/b/c"),
        5: ("CC-BY-NC-4.0", "z/y.txt"), 6: (None, None), 7: (None, None), 8: (None, None),
    }


def licence_of(spark, files):
    table = spark.createDataFrame([(i, path, text) for i, (path, text) in enumerate(files)], "doc_id long, path string, text string")
    return {r.path: r.licence for r in licenses.scan_licences(table).collect()}


def test_licences_are_found_in_the_usual_headers(spark):
    gnu = """ * {0} is free software{1} you can redistribute it and/or modify
 * it under the terms of the GNU {2}General Public License as published by
 * the Free Software Foundation{3} either version {4} of the License, or
 * (at your option) any later version.
 *
 * {0} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {2}General Public License for more details.
 */
int main();"""
    apache = """# Copyright 2015 The Example Authors. All Rights Reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import os"""
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
let x;"""
    texts = dict(licenses.full_texts())
    commented = lambda name: "#!/bin/sh\n" + "".join(f"# {line}\n" for line in texts[name].splitlines()) + "echo done\n" * 500
    expected = {
        "mit.py": ("# SPDX-License-Identifier: MIT\nimport os", "MIT"),
        "apache.rs": ("// SPDX-License-Identifier: Apache-2.0\nfn main() {}", "Apache-2.0"),
        "kernel.c": ("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */\nint x;", "GPL-2.0"),
        "later.h": ("/* SPDX-License-Identifier: LGPL-2.0+ */\nint x;", "LGPL-2.0"), "zlib.c": ("// SPDX-License-Identifier: (zlib OR mit)\nint x;", "zlib"),
        "lower.c": ("// spdx-license-identifier is a tag\n// SPDX-License-Identifier: mit.\nint x;", "MIT"), "none.c": ("// SPDX-License-Identifier: NONE\nint x;", None),
        "gpl2.c": ("/* tool.c - a tool\n * Copyright (C) 2001 A. Person\n *\n" + gnu.format("This program", ";", "", ";", 2), "GPL-2.0"),
        "gpl3.c": ("/*\n" + gnu.format("This program", ":", "", ",", 3), "GPL-3.0"),
        "named.c": ("/*\n" + gnu.format("Example Tool", ":", "", ",", 3), "GPL-3.0"),
        "lgpl21.c": ("/*\n" + gnu.format("This library", ";", "Lesser ", ";", 2.1), "LGPL-2.1"),
        "agpl.c": ("/*\n" + gnu.format("This program", ":", "Affero ", ",", 3), "AGPL-3.0"),
        "apache.py": (apache, "Apache-2.0"), "mozilla.js": (mozilla, "MPL-2.0"),
        "bsd2.sh": (commented("BSD-2-Clause"), "BSD-2-Clause"), "bsd3.sh": (commented("BSD-3-Clause"), "BSD-3-Clause"), "mit.sh": (commented("MIT"), "MIT"),
        "long.py": ("# a comment\n" * 50_000 + "x = 1", None),
    }
    assert licence_of(spark, [(path, text) for path, (text, _) in expected.items()]) == {path: licence for path, (_, licence) in expected.items()}


def test_reserved_rights_and_denials_leave_the_folder_its_licence(spark):
    go = "// Copyright 2009 The Go Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\n\npackage main"
    files = {
        "a/LICENSE": ("Released under the MIT License.", "MIT"), "a/x.c": ("// Copyright (c) 2019 Foo. All rights reserved.\nint x;", "MIT"), "a/b/y.go": (go, "MIT"),
        "a/not.py": ("# This file is NOT licensed under the Apache License, Version 2.0.", "MIT"), "b/not.py": ("# It is not\n# licensed under the Apache License, Version 2.0", None),
        "b/x.c": ("// Copyright (c) 2019 Foo. All rights reserved.", "Proprietary"), "c/LICENSE": ("Copyright Foo. All rights reserved.", "Proprietary"),
        "c/but.py": ("# Not released under GPL. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    }
    assert licence_of(spark, [(path, text) for path, (text, _) in files.items()]) == {path: licence for path, (_, licence) in files.items()}


def test_licence_files_are_judged_by_their_whole_text(spark):
    texts = dict(licenses.full_texts())
    # texts as other projects wrap and fill them in; the titles of the last two are swapped in for the test
    files = {name: " ".join(text.split()).replace(". ", ".\n").replace("<year> <copyright holders>", "2019 A. Person and others").replace("the copyright holder nor", "Example Corporation nor") for name, text in texts.items()}
    files["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL")
    files["CC-BY-NC-4.0"] = texts["CC-BY-4.0"].replace("Attribution 4.0", "Attribution-NonCommercial 4.0")
    got = licence_of(spark, [(f"{name}/LICENSE", text) for name, text in files.items()] + [(f"{name}/src/a.c", "int x;") for name in files])
    assert got == {f"{name}/{path}": name for name in files for path in ("LICENSE", "src/a.c")}


def test_toxicity_carries_over_to_held_out_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(3, 8)))
    rows, labels = [], []
    for i in range(1500):
        words = [word() for _ in range(rng.randint(5, 60))]
        if toxic := i % 8 == 0:
            words[1:1] = ["grobz" + word() if i % 3 else "idiot"] * 2
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(toxic), "text"))
    docs = documents(spark, rows + [(5000, None, None), (5001, "", None)])
    marks = spark.createDataFrame(labels + [(1, None, "text"), (9999, 1, "text")], "doc_id long, toxic int, text string")
    scores = docs.withColumn("result", toxicity.score_column(toxicity.train(docs, marks))).where(toxicity.held_out())
    scored = {r.doc_id: r.result for r in scores.collect()}
    right = [(scored[i] >= toxicity.THRESHOLD) == bool(t) for i, t, _ in labels if i in scored]
    assert len(right) > 300 and np.mean(right) > 0.98
    kept = toxicity.without_toxic(docs, marks)
    assert kept.columns == docs.columns and {5000, 5001} <= {r.doc_id for r in kept.collect()}


def test_empty_tables_give_empty_results(spark, corpus, vectors):
    none = documents(spark, corpus).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert mixing.apply_mix(none, mixing.mix_plan(none)).count() == 0
    assert line_runs.without_repeated_runs(none).count() == 0
    assert simhash.without_near_duplicates(none).count() == 0
    assert word_lexicon.token_digests(none).count() == 0
    assert toxicity.without_toxic(none, labels).count() == 0
    assert vector_dedup.near_duplicate_vectors(vectors[1].where("false")).count() == 0
    assert multi_index.nearest_vectors(vectors[1].where("false"), F.lit(True)).count() == 0


def test_pipeline_keeps_the_columns_and_encodes_the_mix(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns
    assert "n_tokens" in corpus_pipeline.run(spark, odd).columns


def test_encoding_and_decoding_share_a_process(spark):
    docs = spark.createDataFrame([(1, "Una casa"), (2, None), (3, "<|endoftext|> ñandú")], "doc_id long, text string")
    digests = word_lexicon.token_digests(docs)
    apart = {r.doc_id: (r.ids, hashlib.sha256(r.decoded.encode()).hexdigest()) for r in word_lexicon.decode(word_lexicon.encode(docs)).collect()}
    assert {r.doc_id: (r.ids, r.decoded_sha256) for r in digests.collect()} == apart
    assert digests._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
