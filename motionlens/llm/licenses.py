"""Licence scan over a tree of files.

A file's own notice, or the whole text of a licence file, is compared with
notices and whole licence texts by the cosine of sparse TF-IDF vectors.  Where
several are about equally close, the words in which they differ decide.  An
SPDX expression is taken as it stands.  Files without a notice inherit from the
licence file in the nearest directory above them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm.frames import kept_once

# Notices as the licences' publishers suggest them, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-1.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1; you may not use this file except in compliance with the License."),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation."),
    ("GFDL-1.2", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.2 or any later version published by the Free Software Foundation."),
    ("ISC", "This project is licensed under the terms of the ISC license."),
    ("BSD-2-Clause", "This project is licensed under the terms of the BSD 2-Clause license."),
    ("BSD-3-Clause", "This project is licensed under the terms of the BSD 3-Clause license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted. Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License. Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
)
# Parts of words that mark a line as part of a notice, in lower case.
MARKS = ("licen", "copyright", "(c)", "spdx", "rights reserved", "hereby granted", "redistribut")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([-._].*)?$"
LEAST = 0.6
# Templates whose cosine is this close to the best one are told apart by the words in which they differ.
CLOSE = 0.15

_COMMENT = r"[ \t]*(?:#|//|/?\*|--|;|%)"
_EXPRESSION = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[a-z0-9.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[a-z0-9.+-]+\)*)*)"


def full_templates() -> list[tuple[str, str]]:
    """The notices and whole licence texts to compare with.  The AGPL's text is
    the GPL's but for its name and a section on use over a network; the name
    tells them apart."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files(__package__) / "licence_texts").iterdir() if f.name.endswith(".txt")}
    texts["AGPL-3.0"] = re.sub(r"(?i)\bGNU\s+General", "GNU Affero General", texts["GPL-3.0"])
    return [*TEMPLATES, *sorted(texts.items())]


def notices(path: Column, text: Column) -> Column:
    """What may state a text's licence, as an array: its marked lines, the
    paragraphs or comment blocks around them, and all of a licence file.  Empty
    without any."""
    marked = lambda parts: F.array_join(F.filter(parts, lambda part: has_mark(part)), "\n")
    parted = F.regexp_replace(text, rf"(?m)^({_COMMENT}.*)\n(?!{_COMMENT})", "$1\n\n")  # code right below a comment
    whole = F.when(F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILE), text)
    own = F.array(marked(F.split(text, "\n")), marked(F.split(parted, r"\n[^\p{L}\p{N}\n]*(?=\n)")))
    found = F.concat(F.when(has_mark(text), own).otherwise(F.array().cast("array<string>")), F.array(whole))
    return F.array_distinct(F.filter(found, lambda part: part != ""))


def declared(text: Column, names: Sequence[str]) -> Column:
    """A text's first SPDX expression, such as ``MIT OR Apache-2.0``, spelled
    with ``names`` and without ``-only``, ``-or-later`` and ``+``.  NULL without
    one, or if it holds a licence not in ``names``."""
    known = F.create_map(*[F.lit(part) for name in names for part in (name.lower(), name)])
    spaced = F.regexp_replace(F.regexp_extract(text, _EXPRESSION, 1), r"([()])", " $1 ")
    words = F.split(F.trim(F.regexp_replace(spaced, r"\s+", " ")), " ")

    def spelled(word: Column, i: Column) -> Column:
        exception = (i > 0) & (F.upper(F.get(words, i - 1)) == "WITH")
        name = F.try_element_at(known, F.regexp_replace(F.lower(word), r"(-only|-or-later|\+)$", ""))
        return F.when(exception, word).when(F.upper(word).isin("AND", "OR", "WITH", "(", ")"), F.upper(word)).otherwise(name)

    parts = F.transform(words, spelled)
    joined = F.regexp_replace(F.array_join(parts, " "), r"(?<=\() | (?=\))", "")
    return F.when(~F.exists(parts, lambda part: part.isNull()), joined)


def has_mark(text: Column) -> Column:
    """Whether a text holds a word that notices have."""
    text = F.lower(text)
    found = text.contains(MARKS[0])
    for mark in MARKS[1:]:
        found = found | text.contains(mark)
    return found


def term_weights(texts: DataFrame, key: str) -> DataFrame:
    """``(key, term, n)``: how often each word or number is in each text."""
    terms = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    return texts.select(key, terms.alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def matched_notices(notices: DataFrame, templates: Sequence[tuple[str, str]] | None = None, least: float = LEAST) -> DataFrame:
    """``(text, licence, similarity)`` for the notices whose cosine to some
    template is ``least`` or more.

    Of the templates within ``CLOSE`` of the best cosine, the one with the
    fewest surplus and missing words wins, each weighed by its rarity: words
    that these templates share cancel out, so only those in which they differ
    count.  Ties go to the first name.  A licence with a version is named only
    if its version number occurs.  Term rarity is measured over the distinct
    notices and the templates."""
    spark: SparkSession = notices.sparkSession
    templates = full_templates() if templates is None else templates
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, licence string, text string")
    texts = kept_once(notices.select("text").distinct().select(F.xxhash64("text").alias("notice"), "text"), "notices")
    found = kept_once(term_weights(texts, "notice"), "notice_terms")
    models = term_weights(known, "template").join(known.drop("text"), "template")
    everything = found.select("term").union(models.select("term"))
    n = texts.count() + len(templates)
    rarity = everything.groupBy("term").agg((F.log(F.lit(float(n)) / F.count(F.lit(1))) + 1).alias("idf"))
    weigh = lambda rows: rows.join(rarity, "term").withColumn("weight", F.col("n") * F.col("idf"))
    found, models = weigh(found), weigh(models)
    length, total = F.sqrt(F.sum(F.col("weight") * F.col("weight"))), F.sum("weight")
    sizes = found.groupBy("notice").agg(length.alias("size"))
    model_sizes = models.groupBy("template").agg(length.alias("model_size"), total.alias("model_total")).join(known.drop("text"), "template")
    version = F.regexp_extract("licence", r"-(\d+)\.", 1)
    models = models.select("template", "term", F.col("weight").alias("model_weight"), ((version == "") | (version == F.col("term"))).alias("versioned"))
    dots = found.join(models, "term").groupBy("notice", "template").agg(
        F.sum(F.col("weight") * F.col("model_weight")).alias("dot"), F.sum(F.least("weight", "model_weight")).alias("shared"), F.max("versioned").alias("versioned")
    )
    scored = dots.where("versioned").join(sizes, "notice").join(model_sizes, "template")
    cosine = F.round(F.col("dot") / (F.col("size") * F.col("model_size")), 9).alias("similarity")
    apart = F.round(F.col("model_total") - 2 * F.col("shared"), 6).alias("apart")
    # At most one entry for each template, whatever the number of notices.
    near = scored.select("notice", F.struct(apart, "licence", cosine).alias("m")).where(F.col("m.similarity") >= least).groupBy("notice").agg(F.collect_list("m").alias("near"), F.max("m.similarity").alias("top"))
    best = near.select("notice", F.array_min(F.filter("near", lambda m: m["similarity"] >= F.col("top") - CLOSE)).alias("m"))
    return best.join(texts, "notice").select("text", "m.licence", "m.similarity")


def directory(path: Column) -> Column:
    """What stands before the last slash; empty for a file at the top."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def licensed_files(tree: DataFrame, **settings) -> DataFrame:
    """One row per file of ``tree`` (path, text): ``licence``, ``similarity``
    and ``source``, which is ``notice`` or ``inherited``; all NULL if there is
    neither a notice nor a licence file above.  An SPDX expression of known
    licences outranks other notices, with a similarity of 1.

    A licence file speaks for its directory and all below that have none of
    their own; of several in one directory the closest match counts, then the
    first name.  Ancestors are looked up once per directory, not per file.  A
    NULL or empty text has no notice, a NULL path no directory; repeated rows
    get the same answer.
    """
    names = sorted({name for name, _ in settings.get("templates") or full_templates()} - {"proprietary"})
    rows = tree.select("path", notices(F.col("path"), F.col("text")).alias("notices"), declared(F.col("text"), names).alias("declared"))
    rows = kept_once(rows.withColumn("own", F.xxhash64("notices")), "file_notices")
    stated = rows.select("own", F.explode("notices").alias("text"))
    matches = stated.join(matched_notices(stated.select("text"), **settings), "text")
    best = matches.groupBy("own").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "licence")).alias("best"))
    best = kept_once(best.select("own", "best.licence", (-F.col("best.order")).alias("similarity")), "matched_notices")
    rows = rows.drop("notices").join(best, "own", "left").drop("own")
    rows = rows.withColumn("similarity", F.when(F.col("declared").isNotNull(), 1.0).otherwise(F.col("similarity")))
    rows = rows.withColumn("licence", F.coalesce("declared", "licence")).drop("declared")
    rows = rows.withColumn("directory", directory(F.col("path")))
    speaks = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE) & F.col("licence").isNotNull()
    closest = F.min(F.struct((-F.col("similarity")).alias("order"), "licence")).alias("given")
    given = rows.where(speaks).groupBy(F.col("directory").alias("above")).agg(closest)
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    ancestors = rows.select("directory").distinct().where("directory IS NOT NULL").select("directory", F.explode(F.array_distinct(above)).alias("above"))
    nearest = ancestors.join(given, "above").groupBy("directory").agg(F.max_by("given", F.length("above")).alias("given"))
    joined = rows.join(nearest, "directory", "left")
    own = F.col("licence").isNotNull()
    return joined.select(
        "path",
        F.coalesce("licence", "given.licence").alias("licence"),
        F.coalesce("similarity", -F.col("given.order")).alias("similarity"),
        F.when(own, "notice").when(F.col("given").isNotNull(), "inherited").alias("source"),
    )
