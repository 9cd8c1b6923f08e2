"""Licence notices found by comparing passages with licence templates.

A passage is a line, a paragraph, or the whole text. Passages and templates are
normalised alike (lower case, punctuation dropped) and compared by the Dice
coefficient over their different word bigrams. Two sets can only reach the
threshold if their sizes are close, so a passage is compared with templates of
fitting size alone, by an equality join on the size. All of it is built-in
Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8

#: Notices by which texts name their licence, with the SPDX id of the licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]


def normal_words(text: Column) -> Column:
    """Lower-cased words without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_bigrams(words: Column) -> Column:
    """Different pairs of neighbouring words; none for a single word."""
    first, second = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words))
    return F.array_distinct(F.zip_with(first, second, lambda a, b: F.concat_ws(" ", a, b)))


def license_notices(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST_DICE
) -> DataFrame:
    """(doc_id, license, similarity, n_passages): the licences each document names.

    ``similarity`` is the best Dice coefficient of any passage with any template
    of the licence, ``n_passages`` how many different passages reach ``least``.
    Where a passage fits several licences, only the most similar counts, on a
    tie the first by name. Null and empty texts name none; repeated rows with
    one id are judged together; without templates the result is empty."""
    spark = docs.sparkSession
    given = spark.createDataFrame(TEMPLATES if templates is None else templates, "license string, notice string")
    known = given.select("license", word_bigrams(normal_words(F.col("notice"))).alias("known")).filter("size(known) > 0")
    size = F.size("known")
    # 2 * min / (a + b) >= least holds for sizes between these bounds.
    low, high = F.ceil(size * F.lit(least / (2 - least)) - 1e-9), F.floor(size * F.lit((2 - least) / least) + 1e-9)
    known = known.withColumn("n", F.explode(F.sequence(F.greatest(low, F.lit(1).cast("long")), high)))

    text = F.coalesce("text", F.lit(""))
    passages = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"), F.array(text)))
    # Exploding holds the words, so they are made once and not again in the filter.
    found = docs.select("doc_id", F.explode(F.transform(passages, normal_words)).alias("words"))
    longest = known.agg(F.max("n")).first()[0] or 0
    # A long passage of few different bigrams can still fit, so only short ones are ruled out here.
    found = found.filter(F.size("words") > 1).select("doc_id", F.explode(F.array(word_bigrams(F.col("words")))).alias("pairs"))
    found = found.filter(F.size("pairs") <= longest).withColumn("n", F.size("pairs").cast("long"))
    dice = 2 * F.size(F.array_intersect("pairs", "known")) / (F.size("pairs") + F.size("known"))
    matches = found.join(F.broadcast(known), "n").select("doc_id", "pairs", "license", dice.alias("dice")).filter(F.col("dice") >= least)
    best = matches.groupBy("doc_id", "pairs").agg(F.min(F.struct((-F.col("dice")).alias("far"), "license")).alias("top"))
    return best.groupBy("doc_id", F.col("top.license").alias("license")).agg(F.max(-F.col("top.far")).alias("similarity"), F.count("*").alias("n_passages"))
