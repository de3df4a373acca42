"""Find the licence of every file, from its own text or from the folders above it.

Texts are compared with templates by the cosine of their TF-IDF vectors, held as rows
of term and weight. A licence file, and the comment that opens any other file, is
compared as a whole with full licence texts. Lines, and sentences that run over several
lines, are compared with the usual notices if they speak of a licence. An SPDX tag names
its licence and needs no comparison. The tag counts before a full text, that before a
notice, and a notice before a mere reservation of all rights, which also gives way to the
licence of the folder. What a text says it is not licensed under is left out. A licence file (named
LICENSE, LICENCE, COPYING or NOTICE) holds for its folder: files without a notice
inherit from the nearest folder above that has one, found by joining each folder's
path prefixes with the folders' licences.

Defined results for odd rows: a null text has no notice; a null path has no folder, so
it inherits nothing; of equal cosines the first licence by name wins, and of several
licence files in a folder the first by cosine, then by name; repeated rows come out alike.
"""

from __future__ import annotations

import math
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.tables import saved

MIN_COSINE = 0.6
#: Full texts share most of their common words, so they must be nearer.
MIN_TEXT_COSINE = 0.9
#: A passage speaks of a licence if it has one of these words, in any case.
CUES = r"(?i)licen[cs]e|released under|public domain|copyright"
#: A denial, up to the end of its sentence; comment marks may stand between its words.
DENIED = r"(?i)\b(?:not|never|no longer|isn't|aren't)[\s*#/]+(?:\w+[\s*#/]+){0,2}(?:licen[cs]ed|released)[\s*#/]+under[^.]*"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.][^/]*)?$"
#: A sentence ends at a full stop before a capital, or at a line without letters and digits.
SENTENCE_END = r"(?<=[.])[^\p{L}\p{N}]+(?=\p{Lu})|\n[^\p{L}\p{N}\n]*\n"
#: The tag's first licence, without the ending that allows later versions or not.
SPDX_TAG = r"SPDX-License-Identifier:[ \t(]*(?!NONE\b|NOASSERTION\b)(\w+(?:[.-]\w+)*?)(?:-only|-or-later|[+])?(?![.-]?\w)"
#: The comments before a file's first other line, in the marks of common languages.
OPENING = r"""(?s)\A(?:\s*+(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:#|//|--|;|%)[^\n]*+))++"""
RESERVED = "Proprietary"
#: Licences whose text differs from that of a relative in little but the title.
TITLES = {
    "AGPL-3.0": r"GNU AFFERO GENERAL PUBLIC LICENSE\s+Version 3",
    "CC-BY-NC-4.0": r"Attribution-NonCommercial 4[.]0 International",
    "CC-BY-NC-ND-4.0": r"Attribution-NonCommercial-NoDerivatives 4[.]0 International",
    "CC-BY-NC-SA-4.0": r"Attribution-NonCommercial-ShareAlike 4[.]0 International",
    "CC-BY-ND-4.0": r"Attribution-NoDerivatives 4[.]0 International",
}

_GNU = "you can redistribute it and/or modify it under the terms of the GNU"
_FSF = "as published by the Free Software Foundation"

# Usual notices of common licences by SPDX identifier.
NOTICES = {
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, Version 3",
        f"This program is free software: {_GNU} Affero General Public License {_FSF}, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "The ASF licenses this file to You under the Apache License, Version 2.0 "
        '(the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under the Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": [
        "Released into the public domain under CC0 1.0",
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software "
        "to the public domain worldwide.",
    ],
    "GPL-2.0": [
        "Licensed under the GNU General Public License, Version 2",
        f"This program is free software; {_GNU} General Public License {_FSF}; either version 2 of the License, or (at your option) any later version.",
        f"This program is free software; {_GNU} General Public License version 2 {_FSF}.",
    ],
    "GPL-3.0": [
        "Licensed under the GNU General Public License, Version 3",
        f"This program is free software: {_GNU} General Public License {_FSF}, either version 3 of the License, or (at your option) any later version.",
        f"This program is free software: {_GNU} General Public License version 3 {_FSF}.",
    ],
    "ISC": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, Version 2.1",
        f"This library is free software; {_GNU} Lesser General Public License {_FSF}; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, Version 3",
        f"This library is free software: {_GNU} Lesser General Public License {_FSF}, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    RESERVED: ["Copyright. All rights reserved."],
}


def notices() -> list[tuple[str, str]]:
    """Licence and notice."""
    return [(licence, notice) for licence, several in NOTICES.items() for notice in several]


def full_texts() -> list[tuple[str, str]]:
    """Licence and full text, from the files beside this module."""
    folder = package_files("cantera.llm") / "licence_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def terms(text: Column) -> Column:
    """Words and version numbers, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[0-9]+(?:[.][0-9]+)*|\p{L}+[0-9]*"), F.lit(0))


def template_weights(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """TF-IDF weights of the templates' terms, with vectors of length one; ``rarity`` is the term's weight per use."""
    rows = [(i, licence, text) for i, (licence, text) in enumerate(templates)]
    words = spark.createDataFrame(rows, "template int, licence string, text string").select(
        "template", "licence", F.explode(terms(F.col("text"))).alias("term")
    )
    licences = len({licence for licence, _ in templates})
    uses = words.groupBy("term").agg((F.log((licences + 1) / (F.countDistinct("licence") + 1)) + 1).alias("rarity"))
    weighted = words.groupBy("template", "licence", "term").count().join(uses, "term").withColumn("weight", F.col("count") * F.col("rarity"))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    return weighted.select("template", "licence", "term", "rarity", (F.col("weight") / length).alias("share"))


def match_templates(passages: DataFrame, templates: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """The best licence for each ``key`` of a ``passage`` that is near enough to a template."""
    shares = saved(template_weights(passages.sparkSession, templates), "licence-templates")
    known = shares.select("term", "rarity").distinct()
    unknown = math.log(len({licence for licence, _ in templates}) + 1) + 1
    words = passages.dropDuplicates(["key"]).select("key", F.explode(terms(F.col("passage"))).alias("term")).groupBy("key", "term").count()
    weighted = words.join(F.broadcast(known), "term", "left").withColumn("weight", F.col("count") * F.coalesce("rarity", F.lit(unknown)))
    lengths = weighted.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = (
        weighted.drop("rarity").join(F.broadcast(shares), "term")
        .groupBy("key", "template", "licence").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    )
    near = products.join(lengths, "key").withColumn("cosine", F.col("product") / F.col("length")).where(F.col("cosine") >= min_cosine)
    return near.groupBy("key").agg(_best().alias("best")).select("key", "best.licence", "best.cosine")


def _best(*before: str) -> Column:
    """The row that is least in ``before``, then has the greatest cosine; ties go to the first by name."""
    return F.min(F.struct(*before, (-F.round("cosine", 9)).alias("far"), "licence", "cosine"))


def licence_passages(files: DataFrame) -> DataFrame:
    """What each file may say of its licence: ``passage``, its ``key``, and whether it is a ``whole`` text.

    ``titled`` is the licence that a whole text's title names, if the title is needed to tell.
    """
    speaking = files.where(F.col("text").rlike(CUES))
    untagged = F.regexp_replace(F.regexp_replace("text", r"SPDX-License-Identifier:[^\n]*", ""), DENIED, "")
    parts = F.concat(F.split(untagged, "\n"), F.split(untagged, SENTENCE_END))
    cued = F.filter(parts, lambda part: part.rlike(CUES))
    said = speaking.select("doc_id", "path", F.explode(F.array_distinct(F.transform(cued, F.trim))).alias("passage"), F.lit(False).alias("whole"))
    body = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(F.regexp_extract("text", OPENING, 0))
    bodies = speaking.select("doc_id", "path", body.alias("passage"), F.lit(True).alias("whole")).where(F.col("passage").rlike(CUES))
    titled = F.coalesce(*[F.when(F.col("whole") & F.col("passage").rlike(title), F.lit(licence)) for licence, title in TITLES.items()])
    return said.unionByName(bodies).select("*", F.md5("passage").alias("key"), titled.alias("titled"))


def tagged_licences(files: DataFrame) -> DataFrame:
    """Files with an SPDX tag and the licence it names, in the usual case of its letters."""
    tag = F.regexp_extract("text", SPDX_TAG, 1)
    known = sorted({licence for licence, _ in notices() + full_texts()} | set(TITLES))
    usual = F.create_map(*[F.lit(name) for licence in known for name in (licence.lower(), licence)])
    tagged = files.select("doc_id", "path", tag.alias("tag")).where("tag != ''")
    return tagged.select("doc_id", "path", F.lit(0).alias("kind"), F.coalesce(usual[F.lower("tag")], "tag").alias("licence"), F.lit(1.0).alias("cosine"))


def scan_licences(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Licence of every file: its id and path, ``licence``, ``cosine`` and ``found_in``.

    ``files`` has doc_id, path and text. ``found_in`` is the file itself or the folder it inherits from.
    """
    passages = saved(licence_passages(files), "licence-passages")
    matches = match_templates(passages.where("not whole"), notices(), min_cosine).withColumn("whole", F.lit(False)).unionByName(
        match_templates(passages.where("whole"), full_texts(), MIN_TEXT_COSINE).withColumn("whole", F.lit(True))
    )
    kind = F.when(F.col("whole"), 1).when(F.col("licence") != RESERVED, 2).otherwise(3)
    own = saved(
        passages.select("doc_id", "path", "key", "whole", "titled").join(saved(matches, "licence-matches"), ["key", "whole"])
        .withColumn("licence", F.coalesce("titled", "licence")).select("doc_id", "path", kind.alias("kind"), "licence", "cosine")
        .unionByName(tagged_licences(files))
        .groupBy("doc_id", "path").agg(_best("kind").alias("best")).select("doc_id", "path", "best.kind", "best.licence", "best.cosine"),
        "own-licences",
    )
    folder = F.regexp_replace("path", "(^|/)[^/]*$", "")
    of_folder = (
        own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("licensed")).agg(_best("kind").alias("best"))
        .select("licensed", F.col("best.licence").alias("inherited"), F.col("best.cosine").alias("inherited_cosine"))
    )
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    ancestors = folders.select(
        "folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth")
    ).withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/"))
    # null-safe, so that Spark may split the rows of the root, which is above every folder
    nearest = saved(
        ancestors.join(of_folder, F.col("above").eqNullSafe(F.col("licensed"))).groupBy("folder")
        .agg(F.max_by(F.struct("above", "inherited", "inherited_cosine"), "depth").alias("from")).select("folder", "from.*"),
        "folder-licences",
    )
    reserved = (F.col("kind") == 3) & ~F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    mine = own.select(F.col("doc_id").alias("own_id"), F.col("path").alias("own_path"), "licence", "cosine", reserved.alias("reserved"))
    from_text = F.col("licence").isNotNull() & ~(F.col("reserved") & F.col("inherited").isNotNull())
    return (
        files.select("doc_id", "path", folder.alias("in_folder"))
        .join(mine, F.col("doc_id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
        .join(nearest, F.col("in_folder") == F.col("folder"), "left")
        .select(
            "doc_id", "path",
            F.when(from_text, F.col("licence")).otherwise(F.col("inherited")).alias("licence"),
            F.when(from_text, F.col("cosine")).otherwise(F.col("inherited_cosine")).alias("cosine"),
            F.when(from_text, F.col("path")).otherwise(F.col("above")).alias("found_in"),
        )
    )
