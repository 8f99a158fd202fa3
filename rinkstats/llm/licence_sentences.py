"""Licence recognition by sentences: known sentences become identifiers, and
ordered rules over the identifier sequence name the licences.

A text is normalised as a whole (comment marks, case, signs and line ends removed),
so a sentence is found however it is wrapped and whatever signs it holds. Known are
the sentences of licence texts, and statements that something is given under a
licence: any subject, then a word such as "released under", then one or more names.
The rules are tried in order, the longer before the shorter, and a rule uses up
the sentences it matches, so the clauses of a three-clause licence are not taken
for a two-clause one. Built-in Spark expressions do all of it.

Defined results: a NULL or empty text has no sentences and no licences; a known
sentence that no rule uses is reported in ``unmatched``; a denied statement ("not
released under ...") is none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences of licence texts by identifier, in plain words; they are normalised
# like the texts. The wording is that of the public licence texts. Brackets hold an
# example of words that differ from text to text, such as the holder's name.
SENTENCES = {
    "apacheNotExcept": ["you may not use this file except in compliance with the License"],
    "apacheCopy": ["You may obtain a copy of the License at"],
    "mitGrant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions"],
    "mitNotice": ["The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
                  "The above copyright notice and this permission notice (including the next paragraph) shall be "
                  "included in all copies or substantial portions of the Software"],
    "iscGrant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies",
                 "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies"],
    "bsdGrant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met"],
    "bsdSource": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer"],
    "bsdBinary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution"],
    "bsdAdvertise": ["All advertising materials mentioning features or use of this software must display the "
                     "following acknowledgement", "All advertising materials mentioning features or use of this "
                     "software must display the following acknowledgment"],
    "bsdEndorse": ["Neither the name [of the copyright holder] nor the [names of its contributors] may be used to "
                   "endorse or promote products derived from [this software] without [specific] prior written "
                   "permission",
                   "The name of [the author] may not be used to endorse or promote products derived from [this "
                   "software] without [specific] prior written permission",
                   "The names of [the authors] may not be used to endorse or promote products derived from [this "
                   "software] without [specific] prior written permission"],
    "zlibGrant": ["Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions"],
    "publicDomain": ["This is free and unencumbered software released into the public domain"],
}


def _gnu(name: str, version: str, later: bool) -> str:
    """Pattern of a GNU licence's name with its version before or after it."""
    more = r" or (?:at your option )?(?:any )?(?:later|newer|higher)\b(?: version)?"
    number = rf"(?:version |v ?)?{version}\b(?: of the license)?+"
    end = more if later else f"(?!{more})"
    return (rf"{name}(?: as published by the free software foundation)?(?: either)? ?{number}{end}"
            rf"|version {version}{end} of the {name}")


def _creative_commons(version: int, *terms: str) -> str:
    """Pattern of a Creative Commons licence's short and long name."""
    long = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s"}
    return ("(?:cc|creative commons) (?:by|attribution)" + "".join(f" (?:{t}|{long[t]})" for t in terms)
            + f"(?: license)? {version} 0(?: international| unported)?")


GPL = r"(?:gnu )?(?<!lesser )(?<!library )(?<!affero )(?:general public license|gpl)(?: gpl)?"
LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: lgpl)?"
AGPL = r"(?:gnu )?(?:affero general public license|agpl)(?: agpl)?"
GNU = [("agpl", "AGPL", AGPL, "3", "3.0", "3(?: 0)?+"), ("lgpl", "LGPL", LGPL, "3", "3.0", "3(?: 0)?+"),
       ("lgpl", "LGPL", LGPL, "21", "2.1", "2 1"), ("lgpl", "LGPL", LGPL, "2", "2.0", r"2(?! 1\b)(?: 0)?+"),
       ("gpl", "GPL", GPL, "3", "3.0", "3(?: 0)?+"), ("gpl", "GPL", GPL, "2", "2.0", "2(?: 0)?+")]
TERMS = [("Nc", "Sa"), ("Nc", "Nd"), ("Nc",), ("Sa",), ("Nd",), ()]
# Names of licences in statements, as patterns on normalised text: identifier, licence, pattern.
NAMES = [
    ("apacheLicensed", "Apache-2.0", r"apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?"),
    ("mitReleased", "MIT", r"(?:mit|expat)(?: x11)? license"),
    ("bsd3Released", "BSD-3-Clause", r"(?:(?:3|three) clause|new|modified|revised) bsd|bsd (?:3|three) clause"),
    ("bsd2Released", "BSD-2-Clause", r"(?:(?:2|two) clause|simplified|freebsd) bsd|bsd (?:2|two) clause"),
    ("iscReleased", "ISC", "isc license"),
    *((f"{i}Free{n}", f"{name}-{v}-or-later", _gnu(words, number, True)) for i, name, words, n, v, number in GNU),
    *((f"{i}Work{n}", f"{name}-{v}-only", _gnu(words, number, False)) for i, name, words, n, v, number in GNU),
    ("mplSubject", "MPL-2.0", r"(?:mozilla public license|mpl)(?: mpl)? ?(?:version |v ?)?2(?: 0)?"),
    ("eplSubject", "EPL-2.0", r"(?:eclipse public license|epl)(?: epl)? ?(?:version |v ?)?2(?: 0)?"),
    ("boostReleased", "BSL-1.0", r"boost software license(?: version)?(?: 1 0)?"),
    ("cc0", "CC0-1.0", r"(?:creative commons )?(?:cc0|zero)(?: 1 0)?(?: universal)?"),
    *((f"ccBy{''.join(t)}{v}", "-".join(["CC-BY", *map(str.upper, t), f"{v}.0"]),
       _creative_commons(v, *map(str.lower, t))) for v in (4, 3) for t in TERMS),
]
# Ordered rules: a licence and the sentences that, one after the other, state it.
RULES = [
    ("BSD-4-Clause", ["bsdGrant", "bsdSource", "bsdBinary", "bsdAdvertise", "bsdEndorse"]),
    ("BSD-3-Clause", ["bsdGrant", "bsdSource", "bsdBinary", "bsdEndorse"]),
    ("BSD-2-Clause", ["bsdGrant", "bsdSource", "bsdBinary"]),
    ("MIT", ["mitGrant", "mitNotice"]),
    ("Apache-2.0", ["apacheLicensed", "apacheNotExcept", "apacheCopy"]),
    ("Apache-2.0", ["apacheLicensed", "apacheNotExcept"]),
    ("ISC", ["iscGrant"]),
    ("Zlib", ["zlibGrant"]),
    *((licence, [name]) for name, licence, _ in NAMES),
    ("Unlicense", ["publicDomain"]),
]
GIVEN = (r"(?<!\bnot )(?<!\bnot be )(?<!\bnever )(?<!\bno longer )"
         r"(?:(?:licensed|released|distributed?|published|available|offered|provided|covered|shared|used?|copied"
         r"|redistribute it|modify it) under|subject to|governed by|covered by)"
         r" (?:the |an? )?(?:terms (?:and conditions )?of )?(?:either (?:of )?)?(?:both )?(?:the |an? )?")
# What every known sentence and statement holds at least one of.
SIGNS = r"(?i)licen[cs]e|redistribution|permission|public\W+domain|\bunder\b|subject\W+to|governed\W+by|covered\W+by"


def _plain(sentence: str) -> str:
    """Pattern of a known sentence on normalised text; up to 30 words fill an open place."""
    parts = re.split(r"\[[^]]*\]", sentence.lower())
    return " (?:[a-z0-9]+ ){0,30}?".join(re.sub(r"[^a-z0-9]+", " ", p).strip() for p in parts)


def sentence_ids(text: Column, sentences: dict[str, list[str]] = SENTENCES,
                 names: list[tuple[str, str, str]] = NAMES) -> Column:
    """Identifiers of the known sentences and stated licences of a text, in order."""
    known = [(i, "|".join(map(_plain, texts))) for i, texts in sentences.items()]
    known += [(i, pattern) for i, _, pattern in names]
    name = "(?:" + "|".join(pattern for *_, pattern in names) + r")\b"
    # Possessive: a list of licences of any length takes no more of the stack than one.
    stated = rf"{GIVEN}{name}(?:(?: license)? (?:or|and) (?:the )?{name})*+"
    pattern = r"\b(?:" + "|".join([stated, *(p for _, p in known[:len(sentences)])]) + r")\b"
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"(?<=\d)\+", " or later "), "[^a-z0-9]+", " ")
    plain = F.regexp_replace(plain, r"\blicence", "license")
    found = F.flatten(F.transform(F.regexp_extract_all(plain, F.lit(pattern), F.lit(0)), lambda s: F.array_compact(
        F.array(*(F.when(s.rlike(rf"\b(?:{p})\b"), F.lit(i)) for i, p in known)))))
    return F.when(text.rlike(SIGNS), found).otherwise(F.array().cast("array<string>"))


def match_rules(ids: Column, rules: list[tuple[str, list[str]]] = RULES) -> tuple[Column, Column]:
    """Licences named by the ordered rules, and the sequence with its used parts taken out."""
    written = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in parts)).alias("parts"))
                        for name, parts in rules))
    start = F.struct(F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("left"),
                     F.array().cast("array<string>").alias("names"))

    def use(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["parts"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["parts"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_union(state["names"], F.array(rule["name"]))).otherwise(state["names"]).alias("names"))

    state = F.aggregate(written, start, use)
    return state["names"], F.regexp_extract_all(state["left"], F.lit("<([^>]+)>"), F.lit(1))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``sentences`` (identifiers in order), ``licences`` and ``unmatched``."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    names, unmatched = match_rules(F.col("sentences"))
    return (docs.select(docs[id_col].alias("id"), sentence_ids(text).alias("sentences"))
            .select(F.col("id").alias(id_col), "sentences", names.alias("licences"), unmatched.alias("unmatched")))
