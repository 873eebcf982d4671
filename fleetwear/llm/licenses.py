"""Licence notices in texts, retrieved by MinHash and confirmed by exact containment.

Texts are compared by hashes of five-word shingles. Windows twice as long as a template, moving by half their length, hold
any occurrence whole. Each window's minima under BANDS hash functions are looked up among the templates' minima. A window
that contains 0.8 of a template has a Jaccard similarity of at least 0.2 with it and shares a minimum with a probability
above 1 - 0.8 ** BANDS, 99.98%. Windows without any template shingle cannot match and are skipped. A retrieved template
counts only if enough of its shingles are in the window, and every telling one: versions of a licence often differ in nothing
but a number, and the GNU licences in one word of their name. All of it is SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BANDS = 38
WORDS = 5
TELLING = "[0-9]|gnu"  # what a shingle holds that must not be missing

#: SPDX identifiers and the names by which one-line notices call the licences.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPL version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPL version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0", "the Eclipse Public License v2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "ISC": ["the ISC License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License",
                  "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License",
                     "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}
#: What stands before the name in a one-line notice.
LEADS = ("licensed under", "released under", "distributed under", "available under", "published under", "under the terms of")

#: Passages of licences and of their standard headers, as their publishers word them. Those of BSD stand in all its versions.
PASSAGES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 "
                "of the License, or (at your option) any later version."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
                "of the License, or (at your option) any later version."),
    ("GPL-3.0", "you have permission to link or combine any covered work with a work licensed under version 3 of the GNU Affero "
                "General Public License into a single combined work, and to convey the resulting work."),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
                 "version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either "
                 "version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
                 "version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def notices() -> list[tuple[str, str]]:
    """(license, wording) of all known notices: passages, one-line notices and SPDX lines."""
    lines = [(spdx, f"{lead} {name}") for spdx, names in NAMES.items() for name in names for lead in LEADS]
    return PASSAGES + lines + [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in [*NAMES, "Zlib", "Unlicense"]]


def _shingles(text: str, telling: bool = False) -> str:
    """SQL for the shingle hashes of a text, in order, or for those of its telling shingles. ``transform`` over one element
    names the words, so that they are found once. An SPDX line gets a word more, as a short one has only four."""
    parts = ", ".join(f"w[i + {k}]" for k in range(WORDS))
    spdx = f"replace({text}, 'SPDX-License-Identifier:', 'SPDX-License-Identifier is')"
    places = f"sequence(0, size(w) - {WORDS})"
    if telling:
        places = f"filter({places}, i -> concat({parts}) RLIKE '{TELLING}')"
    return (f"transform(array(regexp_extract_all(lower({spdx}), r'[\\p{{L}}\\p{{N}}]+', 0)), w -> if(size(w) < {WORDS}, "
            f"CAST(array() AS array<bigint>), transform({places}, i -> xxhash64({parts}))))[0]")


def _bands(hashes: str) -> str:
    return f"transform(sequence(1, {BANDS}), b -> struct(b AS band, array_min(transform({hashes}, h -> xxhash64(h, b))) AS least))"


def templates(spark: SparkSession, known: Iterable[tuple[str, str]]) -> DataFrame:
    """Template shingles (license, own, telling, span) of (license, wording) pairs; span is the length of the windows that a
    template is looked for in. A notice needs at least five words."""
    frame = spark.createDataFrame(list(known), "license string, notice string")
    return frame.select("license", F.expr(f"array_distinct({_shingles('notice')})").alias("own"), F.expr(
        f"array_distinct({_shingles('notice', telling=True)})").alias("telling")).filter(
        "size(own) > 0").withColumn("span", F.expr("int(2 * pow(2, ceil(log2(size(own)))))"))


def find_licenses(docs: DataFrame, known: Iterable[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licences of which documents (doc_id, text) hold a notice: a window has at least ``least`` of its shingles.

    One row per document and licence: doc_id, license, the best containment and at_word, roughly where the first notice
    starts. ``known`` are (license, wording) pairs, by default those of ``notices``. Documents without a notice, null and empty
    texts give no row; repeated rows give one; other columns are ignored.
    """
    spark = docs.sparkSession
    found = templates(spark, notices() if known is None else known).collect()  # a short list of notices
    own = spark.createDataFrame(found, "license string, own array<long>, telling array<long>, span int")
    every = ", ".join(f"{h}L" if h > -(1 << 63) else "bigint(-9223372036854775808)"
                      for h in sorted({h for r in found for h in r["own"]}))
    spans = ", ".join(map(str, sorted({r["span"] for r in found})))
    windows = f"""transform(array({_shingles("coalesce(string(text), '')")}), h -> transform(array(array_intersect(h, array({every}))),
        hits -> if(size(hits) = 0, NULL, flatten(transform(array({spans}), n -> filter(
            transform(sequence(0, size(h) - 1, n div 2), s -> struct(n AS span, s AS at_word, slice(h, s + 1, n) AS part)),
            x -> arrays_overlap(x.part, hits))))))[0])[0]"""
    parts = docs.select("doc_id", F.explode(F.expr(windows)).alias("x")).select("doc_id", "x.*")
    keyed = parts.select("*", F.explode(F.expr(_bands("part"))).alias("key"))
    lookup = own.select("*", F.explode(F.expr(_bands("own"))).alias("key"))
    share = F.size(F.array_intersect("own", "part")) / F.size("own")
    hits = keyed.join(F.broadcast(lookup), ["span", "key"]).filter(F.size(F.array_except("telling", "part")) == 0).select(
        "doc_id", "license", "at_word", share.alias("containment"))
    return hits.filter(F.col("containment") >= least).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("at_word").alias("at_word"))
