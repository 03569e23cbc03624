"""Finds the licence of each file, from its own notices or its directories' licence files.

Uses Spark SQL functions only.
"""

from __future__ import annotations

import math
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import stored

THRESHOLD = 0.7

# The first sentence of both BSD licences. It means the one with two clauses, unless the third follows.
BSD_CONDITIONS = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"

# Usual notices of common licences, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD", BSD_CONDITIONS),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0."),
]
# The GNU licences share their notices, but for name and version.
GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
GNU_NOTICES = [
    "This work is licensed under the GNU {name} Public License, version {version}.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
]
TEMPLATES += [(license, notice.format(name=name, version=version)) for license, name, version in GNU_LICENSES for notice in GNU_NOTICES]
# Every template has one of these words, and so has every notice that is looked at.
NOTICE_WORDS = r"(?i)licen[cs]e|permission|redistribut|copyright"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"

# The beginning of a notice that speaks for a whole site, as in "Unless otherwise noted, content on this site is licensed under".
# Notices for a part of it, such as its source code, begin otherwise.
SITE_WIDE = (r"(?im)(?:\A\s*|^[ \t]*(?!this\b|our\b))(?:(?:unless|except)\b[^,]*,\s*)?"
             r"(?:(?:all\s+|any\s+|the\s+)*(?:contents?|texts?|materials?|works?|articles|posts|pages)\s+(?:on|of|in|from)\s+)?"
             r"(?:this|our)\s+(?:whole\s+|entire\s+)?(?:web\s?)?(?:site|blog|wiki)\s+(?:is|are)\s+(?=licen[cs]ed\b|released\b)")

# What opens a comment or stands before each of its lines.
COMMENT_MARK = r"""(?im)^[ \t]*(?:/?\*+|//+!?|#+|--+|;+|%+|<!--|["']{3}|rem\b|dnl\b)[ \t]*"""
# Sentences may run over several lines, but not over an empty one. "v." ends none.
SENTENCE_END = r"\n[ \t\r]*\n|(?<=[.!?])(?<!\b[vV]\.)\s+"

# An SPDX line and the identifiers in its expression.
SPDX_LINE = r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]*)"
SPDX_ID = r"(?:^|[\s(])(?!(?:AND|OR|WITH)\b)([A-Za-z0-9][A-Za-z0-9.-]*)"


def full_texts() -> list[tuple[str, str]]:
    """The whole texts of common licences, by SPDX identifier."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in resources(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    # The Affero licence is version 3 of the GPL under its own name, but for one section.
    affero = [("AGPL-3.0", t.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")) for name, t in texts if name == "GPL-3.0"]
    return sorted(texts + affero)


def _spdx_ids(text: Column) -> Column:
    """The licences that a text's SPDX lines name, without exceptions, and without "or later" and the like."""
    lines = F.transform(F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)), lambda x: F.regexp_replace(x, r"(?i)\sWITH\s+[A-Za-z0-9.-]+|\*/.*|-->.*", ""))
    # Text behind the expression is no part of it.
    lines = F.transform(lines, lambda x: F.regexp_extract(x, r"(?i)^[\s(]*[A-Za-z0-9.+-]+[\s)]*(?:(?:AND|OR)[\s(]+[A-Za-z0-9.+-]+[\s)]*)*", 0))
    found = F.flatten(F.transform(lines, lambda x: F.regexp_extract_all(x, F.lit(SPDX_ID), F.lit(1))))
    return F.array_distinct(F.transform(found, lambda x: F.regexp_replace(x, r"-(only|or-later)$", "")))


def _terms(text: Column) -> Column:
    """Lower-case words and version numbers; "v2.0" reads as "version 2"."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"(?<![a-z])v\.?\s*(?=[0-9])", "version "), r"(?<![0-9.])([0-9]+)\.0(?![0-9]|\.[0-9])", "$1")
    return F.regexp_extract_all(plain, F.lit(r"([a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*)"), F.lit(1))


def _vectors(texts: DataFrame, key: str, weights: DataFrame, unseen: float) -> DataFrame:
    """(key, term, value): TF-IDF vectors of length 1. Terms of no template weigh `unseen`."""
    counts = texts.select(key, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))
    raw = counts.join(F.broadcast(weights), "term", "left").withColumn("value", F.col("n") * F.coalesce("weight", F.lit(unseen)))
    raw = stored(raw.select(key, "term", "value"), "vectors")
    length = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    return raw.join(stored(length, "lengths"), key).select(key, "term", (F.col("value") / F.col("length")).alias("value"))


def match_notices(spark: SparkSession, notices: DataFrame, threshold: float, templates: list[tuple[str, str]], texts: list[tuple[str, str]] = ()) -> DataFrame:
    """(notice_key, license, similarity): the most similar template of each notice, if it reaches the threshold.

    A notice must state all numbers of its template, as licences often differ only in
    the version. This doesn't hold for `texts`, the templates that are whole licences.
    """
    known = spark.createDataFrame([(i, *t, i < len(templates)) for i, t in enumerate([*templates, *texts])], "template int, license string, notice string, short boolean")
    each = known.select("template", "license", "short", F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term"))
    number = F.col("term").rlike("^[0-9]")
    weights = each.groupBy("term").agg(F.log1p(F.lit(float(len(templates) + len(texts))) / F.count("*")).alias("weight"))
    unseen = math.log1p(len(templates) + len(texts))
    numbers = each.groupBy("template", "license").agg(F.count_if(F.col("short") & number).alias("numbers"))
    model = _vectors(known, "template", weights, unseen).join(F.broadcast(numbers), "template")
    scores = (_vectors(notices, "notice_key", weights, unseen).join(F.broadcast(model.withColumnRenamed("value", "known")), "term")
              .groupBy("notice_key", "license", "template", "numbers").agg(F.sum(F.col("value") * F.col("known")).alias("similarity"), F.count_if(number).alias("stated"))
              .where("stated >= numbers"))
    best = scores.groupBy("notice_key").agg(F.max(F.struct(F.round("similarity", 9).alias("similarity"), "license")).alias("best"))
    return best.select("notice_key", "best.license", "best.similarity").where(F.col("similarity") >= threshold)


def _by_notice(notices: DataFrame, matched: DataFrame) -> DataFrame:
    """(notice_key, license, similarity): what is found in each notice as a whole or, if they match better, in its single lines."""
    lines = F.filter(F.split("notice", r"\n"), lambda x: x.rlike(NOTICE_WORDS))
    parts = notices.where("not is_licence and instr(notice, '\n') > 0").select("notice_key", F.explode(lines).alias("line"))
    every = notices.select("notice_key", F.col("notice_key").alias("part"), F.lit(True).alias("whole")).unionByName(
        parts.select("notice_key", _line_key(F.col("line")).alias("part"), F.lit(False).alias("whole")))
    found = every.join(matched.withColumnRenamed("notice_key", "part"), "part")
    sides = [F.struct(F.coalesce(F.max(F.when(side, F.col("similarity"))), F.lit(0.0)).alias("similarity"), F.lit(k).alias("whole"), F.collect_set(F.when(side, F.col("license"))).alias("licenses"))
             for k, side in [(1, F.col("whole")), (0, ~F.col("whole"))]]
    best = found.groupBy("notice_key").agg(F.greatest(*sides).alias("best"))
    return best.select("notice_key", F.explode("best.licenses").alias("license"), "best.similarity")


def _specific(licenses: Column) -> Column:
    """Sorted licences, where the conditions that all BSD licences share stand for one of them."""
    bsd = F.when(F.array_contains(licenses, "BSD") & ~F.array_contains(licenses, "BSD-3-Clause"), F.array(F.lit("BSD-2-Clause"))).otherwise(F.array().cast("array<string>"))
    return F.array_sort(F.array_union(F.array_remove(licenses, "BSD"), bsd))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lit(False), line)


def scan_licenses(files: DataFrame, threshold: float = THRESHOLD, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The licences of files (file_id, path, text), one row per input row.

    Returns (file_id, path, licenses, similarity, inherited_from). A file's
    notices are its sentences with a word such as "license", without comment marks and
    wherever lines break; where a single line matches better than the sentence around
    it, the lines count. A licence file (LICENSE, COPYING) is one notice and is compared
    with whole licence texts too. Each notice gets the licence of the template with the
    largest TF-IDF cosine, from `threshold` on, among those whose version numbers it
    states, and those that its SPDX lines name, with a similarity of 1; `similarity` is
    the largest of a file. A file without a notice of its own inherits those of the
    nearest directory above it that has any; `inherited_from` names that directory ("" is
    the root). A directory has the notices of its licence files, and those in its other
    files that speak for the whole site ("content on this site is licensed under"). Others have nulls. Null texts and paths have no
    notices and no directories.
    """
    is_licence = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    rows = files.select("file_id", "path", F.xxhash64(F.when(is_licence, 1).otherwise(0), "text").alias("text_key"), is_licence.alias("is_licence"), "text")
    naming = rows.where(F.col("text").rlike(NOTICE_WORDS) | F.col("is_licence"))
    sentences = F.filter(F.split(F.regexp_replace("text", COMMENT_MARK, ""), SENTENCE_END), lambda x: x.rlike(NOTICE_WORDS))
    found = naming.select("text_key", "is_licence", F.explode(F.when(F.col("is_licence"), F.array("text")).otherwise(sentences)).alias("notice")).where("notice is not null")
    site_wide = ~F.col("is_licence") & F.col("notice").rlike(SITE_WIDE)
    found = found.select("text_key", "is_licence", (F.col("is_licence") | site_wide).alias("shared"), F.when(site_wide, F.regexp_replace("notice", SITE_WIDE, "")).otherwise(F.col("notice")).alias("notice"))
    found = stored(found.withColumn("notice_key", F.when(F.col("is_licence"), F.xxhash64("is_licence", "notice")).otherwise(_line_key(F.col("notice")))).distinct(), "notices")
    notices = found.select("notice_key", "is_licence", "notice").distinct()
    lines = notices.where("not is_licence").select(F.explode(F.split("notice", r"\n")).alias("notice")).where(F.col("notice").rlike(NOTICE_WORDS))
    short = stored(notices.where("not is_licence").select("notice_key", "notice").unionByName(lines.select(_line_key(F.col("notice")).alias("notice_key"), "notice")).distinct(), "short-notices")
    spark = files.sparkSession
    named = notices.select("notice_key", F.explode(_spdx_ids(F.col("notice"))).alias("license"), F.lit(1.0).alias("similarity"))
    matched = match_notices(spark, short, threshold, templates).unionByName(match_notices(spark, notices.where("is_licence"), threshold, templates, full_texts()))
    matched = _by_notice(notices, stored(matched, "matched")).unionByName(named)
    own = (found.join(stored(matched, "found"), "notice_key").groupBy("text_key")
           .agg(_specific(F.collect_set("license")).alias("licenses"), F.max("similarity").alias("similarity"),
                _specific(F.collect_set(F.when(F.col("shared"), F.col("license")))).alias("shared"), F.max(F.when(F.col("shared"), F.col("similarity"))).alias("shared_similarity")))
    own = stored(own, "own")
    placed = rows.select("file_id", "path", "text_key", F.regexp_replace("path", r"/?[^/]*$", "").alias("directory"))
    placed = placed.join(own, "text_key", "left").drop("text_key")
    return _inherit(placed)


def _inherit(files: DataFrame) -> DataFrame:
    """Fills in the licences of the nearest directory above, joined by path."""
    holders = (files.where("directory is not null and size(shared) > 0").select("directory", F.explode("shared").alias("license"), F.col("shared_similarity").alias("similarity"))
               .groupBy("directory").agg(F.array_sort(F.collect_set("license")).alias("above"), F.max("similarity").alias("above_similarity")))
    holders = stored(holders.withColumnRenamed("directory", "holder"), "holders")
    parts = F.split("directory", "/")
    above = F.concat(F.array(F.lit("")), F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/")))
    folders = files.where("directory is not null").select("directory").distinct()
    nearest = (folders.select("directory", F.explode(F.array_distinct(above)).alias("holder")).join(holders, "holder")
               .groupBy("directory").agg(F.max(F.struct(F.length("holder").alias("depth"), "holder", "above", "above_similarity")).alias("near")))
    joined = files.join(stored(nearest, "nearest").withColumnRenamed("directory", "of"), F.col("directory") == F.col("of"), "left")
    lacking = F.col("licenses").isNull()
    return joined.select("file_id", "path", F.coalesce("licenses", "near.above").alias("licenses"), F.coalesce("similarity", "near.above_similarity").alias("similarity"),
                         F.when(lacking, F.col("near.holder")).alias("inherited_from"))
