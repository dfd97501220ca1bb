"""Finds the licence of each file in a tree of files.

The lines of a file that speak of licensing form its notice. The notice's words,
weighted by how few templates have them (TF-IDF), are compared with each
template by cosine; the best one over the threshold is the file's own licence.
Each paragraph with such a line is compared too, also with the licences' full texts
(``licences/``), and so is the whole text of a licence file. An
``SPDX-License-Identifier`` comes before all of these.

A file without one inherits from the nearest directory above it that has a
licence file (``LICENSE``, ``LICENCE``, ``COPYING`` or ``UNLICENSE``).

A null or empty text has no notice. Rows with one path are one file. A null
path is in no directory and inherits nothing; it gives one row. Of equally good
templates or licence files, the first by name wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as packaged

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence names (SPDX) and notices by which files name or open them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. CC0 public domain dedication."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Proprietary", "All rights reserved."),
)

SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)"
NOTICE_LINE = r"(?i)\b(licen[cs]e[ds]?|copyright|copyleft|permission|permitted|redistribut\w+|rights reserved|public domain|spdx\S*)\b"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
WORD = r"[^a-z0-9.]+"


def words_of(text: Column) -> Column:
    """Lower-case words; a dot stays within version numbers only."""
    plain = F.regexp_replace(F.lower(text), r"\.(?![0-9])", " ")
    return F.filter(F.split(plain, WORD), lambda w: w != "")


def full_texts() -> list[tuple[str, str]]:
    """Licence names and their full texts."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in packaged(__package__).joinpath("licences").iterdir() if f.name.endswith(".txt")}
    # The Affero licence is the GPL's text but for its name and one section.
    texts["AGPL-3.0"] = re.sub("GNU GENERAL", "GNU AFFERO GENERAL", texts["GPL-3.0"], count=4, flags=re.IGNORECASE)
    return sorted(texts.items())


def template_weights(templates=TEMPLATES, least_idf: float = 1) -> tuple[list[tuple[int, str, str, float]], dict[str, float]]:
    """(template, licence, word, weight) with weights of length 1 per template, and each word's IDF."""
    bags = [Counter(w for w in re.split(WORD, re.sub(r"\.(?![0-9])", " ", text.lower())) if w) for _, text in templates]
    among = Counter(word for bag in bags for word in bag)
    idf = {word: math.log((1 + len(bags)) / (1 + n)) + least_idf for word, n in among.items()}
    rows = []
    for number, ((licence, _), bag) in enumerate(zip(templates, bags, strict=True)):
        length = math.sqrt(sum((n * idf[w]) ** 2 for w, n in bag.items()))
        rows += [(number, licence, word, n * idf[word] / length) for word, n in sorted(bag.items())]
    return rows, idf


def like_templates(notices: DataFrame, least_cosine: float, templates, least_idf: float = 1) -> DataFrame:
    """``path``, ``licence`` and ``cosine`` of each notice (``path``, ``part``, ``notice``) and template that are alike."""
    rows, idf = template_weights(templates, least_idf)
    weights = notices.sparkSession.createDataFrame(rows, "template int, licence string, word string, weight double")
    unknown = math.log(1 + len(templates)) + least_idf
    known = notices.sparkSession.createDataFrame(sorted(idf.items()), "word string, idf double")
    words = notices.select("path", "part", F.explode(words_of(F.col("notice"))).alias("word"))
    # The templates' words are a list of this package or the caller's, of some thousand rows.
    counts = words.groupBy("path", "part", "word").count().join(F.broadcast(known), "word", "left")
    vectors = counts.select("path", "part", "word", (F.col("count") * F.coalesce("idf", F.lit(unknown))).alias("own"))
    lengths = vectors.groupBy("path", "part").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"))
    return (
        vectors.join(F.broadcast(weights), "word")
        .groupBy("path", "part", "template", "licence")
        .agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
        .join(lengths, ["path", "part"])
        .withColumn("cosine", F.round(F.col("dot") / F.col("length"), 6))
        .where(F.col("cosine") >= least_cosine)
        .select("path", "licence", "cosine")
    )


def own_licences(files: DataFrame, path: str, text: str, least_cosine: float, templates=TEMPLATES, least_full_cosine: float = 0.8) -> DataFrame:
    """``path``, ``licence`` and ``cosine`` of files whose notice is like a template or a full text, or names its licence."""
    speaking = files.where(files[text].rlike(NOTICE_LINE)).select(files[path].alias("path"), files[text].alias("text"))
    of_licensing = lambda part: part.rlike(NOTICE_LINE)
    lines = F.array_join(F.filter(F.split("text", "\n"), of_licensing), " ")
    blocks = F.filter(F.split("text", r"\n\s*\n"), of_licensing)
    whole = F.when(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    notices = speaking.select("path", F.posexplode(F.concat(F.array(lines), blocks)).alias("part", "notice"))
    texts = speaking.select("path", F.posexplode(F.concat(whole, blocks)).alias("part", "notice"))
    # "GPL-2.0-only" and "GPL-2.0-or-later" are "GPL-2.0" here, as in the templates.
    named = speaking.select("path", F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"-(only|or-later)\b", "").alias("licence")).where("licence <> ''")
    return (
        like_templates(notices, least_cosine, templates)
        .unionByName(like_templates(texts, least_full_cosine, full_texts(), least_idf=0))
        .withColumn("named", F.lit(1))
        .unionByName(named.withColumns({"cosine": F.lit(1.0), "named": F.lit(0)}))
        .groupBy("path")
        .agg(F.min(F.struct("named", (-F.col("cosine")).alias("less"), "licence")).alias("best"))
        .select("path", F.col("best.licence").alias("licence"), (-F.col("best.less")).alias("cosine"))
    )


def directory_of(path: Column) -> Column:
    """The part before the last slash; empty at the top of the tree."""
    return F.regexp_extract(path, r"^(?s:(.*))/[^/]*$", 1)


def inherited_licences(directories: DataFrame, licences: DataFrame) -> DataFrame:
    """``directory``, ``licence`` and ``origin`` by the nearest of a directory and those above it in ``licences``.

    Directories are joined, not files, so one with most of the files is one row.
    """
    parts = F.filter(F.split("directory", "/"), lambda p: p != "")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("origin")))
    return (
        directories.select("directory", F.explode(above).alias("a"))
        .select("directory", "a.depth", "a.origin")
        .join(licences, "origin")
        .groupBy("directory")
        .agg(F.max_by(F.struct("licence", "origin"), "depth").alias("nearest"))
        .select("directory", "nearest.licence", "nearest.origin")
    )


def scan_licences(files: DataFrame, path: str = "path", text: str = "text", least_cosine: float = 0.6, templates=TEMPLATES) -> DataFrame:
    """Per file: ``path``, ``licence``, ``cosine`` of its own notice, and ``origin``, the directory it inherits from."""
    own = own_licences(files, path, text, least_cosine, templates)
    name = F.element_at(F.split("path", "/"), -1)
    by_directory = (
        own.where(name.rlike(LICENCE_FILE))
        .groupBy(F.array_join(F.filter(F.split(directory_of(F.col("path")), "/"), lambda p: p != ""), "/").alias("origin"))
        .agg(F.min_by("licence", "path").alias("licence"))
    )
    listed = files.select(files[path].alias("path")).distinct().withColumn("directory", directory_of(F.col("path")))
    inherited = inherited_licences(listed.where("path IS NOT NULL").select("directory").distinct(), by_directory)
    return (
        listed.join(own.withColumnRenamed("licence", "own"), "path", "left")
        .join(inherited, "directory", "left")
        .select(
            "path",
            F.coalesce("own", "licence").alias("licence"),
            "cosine",
            F.when(F.col("own").isNull(), F.col("origin")).alias("origin"),
        )
    )
