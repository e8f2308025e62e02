"""License notices in documents.

Overlapping windows of words are compared with templates by MinHash bands,
and the word shingles of a template must then really occur in the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: License notices as they stand in files and on pages, by SPDX identifier; reserved rights and copyright lines, which
#: have none, by names of their own.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("All-rights-reserved", "All rights reserved"),
    ("Copyright", "Copyright (c) 2024"),
]
#: A copyright line of any year, with or without its sign, within three words.
COPYRIGHT_LINE = r"^(.* )?copyright (c )?(19|20)[0-9]{2}( .*)?$"
SHINGLE = 3
#: Share of a template's shingles that a window must hold.
CONTAINED = 0.8
#: Every window that can hold CONTAINED of a template has one of these word beginnings.
SIGNS = ("licens", "software", "permission", "redistribut", "copyright", "binary", "rights")
#: Window lengths in words; each serves templates of 3/8 to 3/4 of its length, and windows start every quarter length.
WINDOWS = (4, 8, 16, 32, 64)
#: Bands of one hash each.  A template of 3/8 of a window, of which 0.8 is there, has a similarity of at least 0.25 with
#: the window, so one band in 32 agrees with a probability of 1 - 0.75 ** 32 = 0.9999.
BANDS = 32


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Distinct runs of SHINGLE words; those with a copyright line are all the same."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(words, i, SHINGLE), " "))
    return F.array_distinct(F.transform(runs, lambda run: F.when(
        run.contains("copyright ") & run.rlike(COPYRIGHT_LINE), "copyright year").otherwise(run)))


def _bands(shingles: Column) -> Column:
    """The smallest hash of all shingles under each of BANDS hash functions."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))))


def _windows(words: Column) -> Column:
    """Windows of every length, one each quarter length, that have a word with one of SIGNS."""
    signs = F.filter(F.transform(words, lambda w, i: F.when(w.rlike("^(" + "|".join(SIGNS) + ")"), i)),
                     lambda i: i.isNotNull())

    def of_length(size: int) -> Column:
        step = size // 4
        around = lambda i: F.sequence(F.greatest(F.lit(0), F.floor((i - size) / step).cast("int") + 1),
                                      F.floor(i / step).cast("int"))
        return F.transform(F.array_distinct(F.flatten(F.transform(signs, around))), lambda k: F.struct(
            F.lit(size).alias("size"), (k * step + 1).alias("start"), F.slice(words, k * step + 1, size).alias("words")))

    return F.concat(*map(of_length, WINDOWS))


def license_templates(spark, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Templates with their shingles and the window length that suits them."""
    rows = spark.createDataFrame([(i, *notice) for i, notice in enumerate(notices)], "template int, license string, notice string")
    rows = rows.withColumn("words", _words(F.col("notice"))).withColumn("wanted", _shingles(F.col("words")))
    suits = F.coalesce(*[F.when(F.size("words") <= size * 3 // 4, size) for size in WINDOWS], F.lit(WINDOWS[-1]))
    return rows.select("template", "license", "wanted", suits.alias("size"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """License notices in every document.

    Returns a row for each document and license found: ``doc_id, license,
    contained`` (the largest share of a notice's three-word shingles in one
    window, 0.8 to 1; those with a number must all be there) and ``first_word``, where the first such window starts.
    Documents without a notice, null and empty texts give no row; rows that
    repeat an id count as one document.  ``notices`` may be replaced by others
    of up to 48 words that contain the words in SIGNS.
    """
    text = F.col(text_col).cast("string")
    signed = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).where(
        F.lower("text").rlike("|".join(SIGNS))).select("doc_id", _words(F.col("text")).alias("words"))
    windows = signed.select("doc_id", F.explode(_windows(F.col("words"))).alias("window")).select("doc_id", "window.*")
    windows = windows.withColumn("have", _shingles(F.col("words"))).drop("words")

    # The templates are a constant of this module or a short argument, so they are small enough for every task.
    templates = license_templates(docs.sparkSession, notices)
    keys = templates.select("template", "size", F.posexplode(_bands(F.col("wanted"))).alias("band", "hash")).groupBy(
        "size", "band", "hash").agg(F.collect_list("template").alias("templates"))
    banded = windows.select("doc_id", "size", "start", "have", F.posexplode(_bands(F.col("have"))).alias("band", "hash"))
    met = banded.join(F.broadcast(keys), ["size", "band", "hash"]).select(
        "doc_id", "start", "have", F.explode("templates").alias("template"))
    share = F.size(F.array_intersect("have", "wanted")) / F.size("wanted")
    found = met.join(F.broadcast(templates.drop("size")), "template").withColumn("contained", share)
    # Notices of one family differ in their version alone, so every number must be there.
    numbers = F.filter("wanted", lambda w: w.rlike("[0-9]"))
    found = found.where((F.col("contained") >= CONTAINED) & (F.size(F.array_except(numbers, "have")) == 0))
    return found.groupBy("doc_id", "license").agg(
        F.max("contained").alias("contained"), (F.min("start") - 1).cast("long").alias("first_word"))
