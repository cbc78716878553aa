"""Licence notices recognised sentence by sentence.

Texts are cut into sentences, whose normalised form is looked up among known
licence sentences.  A licence rule is an ordered list of sentence identifiers;
it applies where a document's sequence of known sentences contains that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Known sentences of licence notices and texts, by identifier.
SENTENCES = {
    "apache-header": "Licensed under the Apache License, Version 2.0",
    "apache-header-the": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "apache-see": "See the License for the specific language governing permissions and limitations under the License",
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-title-short": "MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-short": "Licensed under the GNU General Public License v3.0",
    "gpl2-short": "Licensed under the GNU General Public License v2.0",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "lgpl2-short": "Licensed under the GNU Lesser General Public License v2.1",
    "lgpl3-short": "Licensed under the GNU Lesser General Public License v3.0",
    "agpl3-short": "Licensed under the GNU Affero General Public License v3.0",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0",
    "cc-by-short": "Licensed under CC BY 4.0",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc0-waived": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "bsd-forms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}

#: Ordered licence rules: SPDX identifier (or the notice "all-rights-reserved") and its sentences.
RULES = [
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-header-the", "apache-comply"]),
    ("Apache-2.0", ["apache-header-the", "apache-comply", "apache-copy", "apache-as-is", "apache-see"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-title", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-title-short", "mit-grant", "mit-notice"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("GPL-2.0-only", ["gpl2-short"]),
    ("LGPL-2.1-only", ["lgpl2-short"]),
    ("LGPL-3.0-only", ["lgpl3-short"]),
    ("AGPL-3.0-only", ["agpl3-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
    ("CC-BY-4.0", ["cc-by-short"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-long"]),
    ("CC0-1.0", ["cc0-waived"]),
    ("MPL-2.0", ["mpl2-form"]),
    ("MPL-2.0", ["mpl2-form", "mpl2-copy"]),
    ("BSD-2-Clause", ["bsd-forms", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-forms", "bsd-source", "bsd-binary", "bsd-names"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["reserved"]),
]

#: The GNU licences with a standard notice: SPDX identifier, name and version.
GNU_LICENSES = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
for _spdx, _name, _version in GNU_LICENSES:
    _terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _by = "as published by the Free Software Foundation"
    _details = f"{_name} details"
    SENTENCES[_details] = f"See the GNU {_name} Public License for more details"
    for _form, _end, _words in (
            ("later", "or-later", f"{_terms} {_by}, either version {_version} of the License, or (at your option) any later version"),
            ("only", "only", f"{_terms} {_by}, version {_version} of the License"),
            ("short only", "only", f"{_terms} {_by}, version {_version}"),
            ("version first", "only", f"{_terms} version {_version} {_by}")):
        _key = f"{_name} {_version} {_form}"
        SENTENCES[_key] = _words
        RULES += [(f"{_spdx}-{_end}", [_key]), (f"{_spdx}-{_end}", [_key, "gpl-hope", _details])]

#: Parts of normalised sentences that name a program, a holder or more detail, and the wording looked up instead.
VARIANTS = [
    (r"^.*\bis free software you (?:can|may) redistribute it", "this program is free software you can redistribute it"),
    (r"^.*\bis distributed in the hope that it will be useful but without any warranty.*$",
     "this program is distributed in the hope that it will be useful but without any warranty"),
    (r"^.*\bnames? of .{1,200} may (?:not )?be used to endorse or promote",
     "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"),
]

#: An SPDX tag and its expression, such as "(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)".
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*(?<![.-])\)*"
SPDX_TAG = rf"(?i:SPDX-License-Identifier):[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"

#: Every known sentence has one of these words; a text without them is done.
KEYWORDS = ["license", "permission", "redistribution", "rights", "warranty", "mpl", "copyright", "public domain"]

#: White space after an end mark (not after a single letter or digit, as in "v. 2.0" or "1. Source").
END_MARK = r"(?<=[.!?])(?<!\s\w\.)\s+"
#: A line without a letter or digit is empty, also one with just a comment mark ("#", "*", "//").
EMPTY_LINE = r"\n[^\p{L}\p{N}\n]*(?=\n)"
#: The start of a list entry on a new line, also in a comment: "2.", "(b)", "-" or "# *".  A lone "*" may be a comment mark.
LIST_MARK = r"\n[^\p{L}\p{N}\n]*(?=\b(?:\d{1,2}|[a-zA-Z])[.)]\s)|\n\s*(?:[-•]|(?:#+|//+|[*;]+)[ \t]+[-*•])[ \t]"
#: Comment marks made of letters.
COMMENT_WORD = r"(?im)^[ \t]*(?:dnl|@?rem)\b"


def _normalised(sentence):
    """Lower case without list number; every run of other characters than letters and digits is one space."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"^[^\p{L}\p{N}]*(?:\d{1,2}|[a-z])[.)]\s", ""), r"[^\p{L}\p{N}]+", " "))
    for pattern, wording in VARIANTS:
        words = F.regexp_replace(words, pattern, wording)
    return words


def tagged_licenses(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and ``license`` of every licence in an SPDX tag, whether known here or not.

    Exceptions ("WITH ...") are left out.  Names are written as in ``RULES``, and
    the older "GPL-2.0" and "GPL-2.0+" as "GPL-2.0-only" and "GPL-2.0-or-later".
    """
    names = F.create_map(*[F.lit(x) for name in sorted({name for name, _ in RULES}) for x in (name.lower(), name)])
    tags = F.explode(F.regexp_extract_all("text", F.lit(SPDX_TAG), F.lit(1)))
    parts = F.regexp_extract_all(F.regexp_replace("tag", r"\sWITH\s+\S+", ""), F.lit(r"[A-Za-z0-9.+-]+"), F.lit(0))
    name = F.regexp_replace(F.regexp_replace("name", r"(?i)^([AL]?GPL-\d\.\d)\+$", "$1-or-later"), r"(?i)^([AL]?GPL-\d\.\d)$", "$1-only")
    return (docs.where("contains(lower(text), 'spdx-license-identifier')")
            .select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", tags.alias("tag"))
            .select("row", "doc_id", F.explode(parts).alias("name")).where("name not in ('AND', 'OR', 'NONE', 'NOASSERTION')")
            .select("row", "doc_id", F.coalesce(F.try_element_at(names, F.lower(name)), name).alias("license")))


def known_sentences(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``reading``, ``place`` and ``sentence`` (identifier) of every known sentence.

    Licence texts are often wrapped, also within source comments, so each text is
    read three times: with every line break as a sentence end, with only empty
    lines as such, and with empty lines, colons and list marks.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list(SENTENCES.items()), "sentence string, words string").select("sentence", _normalised(F.col("words")).alias("words"))
    candidates = (docs.select("doc_id", "text").where(" or ".join(f"contains(lower(text), '{w}')" for w in KEYWORDS))
                  .select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text"))
    text = F.regexp_replace("text", COMMENT_WORD, "")
    ends = [r"\n", EMPTY_LINE, EMPTY_LINE + r"|(?<=:)\s+|" + LIST_MARK]
    readings = F.array(*[F.split(text, f"{END_MARK}|{end}") for end in ends])
    return (candidates.select("doc_id", "row", F.posexplode(readings).alias("reading", "sentences"))
            .select("doc_id", "row", "reading", F.posexplode("sentences").alias("place", "words"))
            .withColumn("words", _normalised(F.col("words"))).where("words <> ''")
            .join(F.broadcast(known), "words")  # a fixed list
            .select("row", "doc_id", "reading", "place", "sentence"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``license`` and ``n_sentences`` for every licence that a document's text names.

    Reads ``doc_id`` and ``text``.  Sentences are compared without case and
    punctuation; unknown ones in between are passed over.  Where several rules
    start at one sentence, the longest counts; ``n_sentences`` is the length of
    the longest rule met for a licence, and an SPDX tag counts as one sentence.  Texts that are NULL, empty or free of
    licences give no row; exactly repeated rows give one.
    """
    rules = docs.sparkSession.createDataFrame([(name, ids[0], ids) for name, ids in RULES], "license string, sentence string, rule array<string>")
    longest = max(len(ids) for _, ids in RULES)
    text_order = Window.partitionBy("row", "reading").orderBy("place")
    hits = (known_sentences(docs).distinct()
            .withColumn("following", F.collect_list("sentence").over(text_order.rowsBetween(0, longest - 1)))
            .join(F.broadcast(rules), "sentence")  # a fixed list
            .where(F.slice("following", F.lit(1), F.size("rule")) == F.col("rule")))
    best = hits.groupBy("row", "reading", "place").agg(
        F.first("doc_id").alias("doc_id"), F.max(F.struct(F.size("rule").alias("n_sentences"), "license")).alias("best"))
    found = best.select("row", "doc_id", "best.license", "best.n_sentences").union(tagged_licenses(docs).withColumn("n_sentences", F.lit(1)))
    return (found.groupBy("row", "license").agg(F.first("doc_id").alias("doc_id"), F.max("n_sentences").alias("n_sentences"))
            .select("doc_id", "license", "n_sentences"))
