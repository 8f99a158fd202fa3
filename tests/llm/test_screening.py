"""Licences, toxicity, page text, pseudonyms and the pipeline on made-up rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rinkstats.llm import licence_sentences, main_text, pseudonyms, toxicity
from rinkstats.llm.page_layouts import LAYOUTS, labelled_pages


def test_licences(spark):
    bsd = licence_sentences.SENTENCES
    clauses = [bsd[i][0] for i in ("bsdGrant", "bsdSource", "bsdBinary", "bsdEndorse")]
    texts = [None, "", "Goal.\nLicensed under the Apache License, Version 2.0.", "an open end\nReleased under the MIT License.",
             "# " + ".\n# ".join(clauses) + ".", f"{clauses[0]}: 1. {clauses[1]}. 2. {clauses[2]}.", clauses[1] + ".",
             "Licensed under CC BY-NC 4.0. This work is licensed under the GNU General Public License, version 3.",
             "Permission to skate is hereby granted."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licence_sentences.find_licences(docs).collect()}
    assert [found[i].licences for i in range(len(texts))] == [
        [], [], ["Apache-2.0"], ["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"], [], ["GPL-3.0-only", "CC-BY-NC-4.0"], []]
    assert found[6].unmatched == ["bsdSource"]


# Published notices, with what they state.
NOTICES = [
    ("GPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""),
    ("GPL-2.0-or-later", """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version."""),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License version 2 as
# published by the Free Software Foundation."""),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    ("Apache-2.0", """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at"""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    *((f"CC-BY-{terms}-4.0", f"This work is licensed under CC BY-{terms} 4.0.") for terms in ("NC-SA", "NC-ND", "ND")),
    *((f"CC-BY{short}-3.0", f"This work is licensed under a Creative Commons Attribution{long} 3.0 Unported License.")
      for short, long in (("", ""), ("-NC", "-NonCommercial"), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivs"),
                          ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivs"))),
    ("CC0-1.0", "This work is published under CC0 1.0 Universal."),
    *((f"{short}-{version}-or-later", f"""    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU {long} General Public
    License as published by the Free Software Foundation; either
    version {version.removesuffix(".0")} of the License, or (at your option) any later version.""")
      for short, long, version in (("LGPL", "Library", "2.0"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3.0"),
                                   ("AGPL", "Affero", "3.0"))),
    *((f"{short}-{version}-only", f"Licensed under the GNU {long} General Public License, version {version}.")
      for short, long, version in (("LGPL", "Library", "2.0"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3.0"),
                                   ("AGPL", "Affero", "3.0"))),
    ("EPL-2.0", """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at"""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
NOTICES.append(("BSD-3-Clause", dict(NOTICES)["BSD-2-Clause"] + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""))
NOTICES.append(("BSD-4-Clause", dict(NOTICES)["BSD-3-Clause"].replace("3. Neither", """3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software
   developed by the organization.

4. Neither""")))


def licences_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.licences, r.unmatched) for r in licence_sentences.find_licences(docs).orderBy("doc_id").collect()]


def test_published_notices_of_every_licence(spark):
    assert {name for name, _ in NOTICES} == {name for name, _ in licence_sentences.RULES}
    assert licences_of(spark, [text for _, text in NOTICES]) == [([name], []) for name, _ in NOTICES]


def test_licences_with_other_holders_and_subjects(spark):
    # Made-up holders and subjects.
    bsd = dict(NOTICES)["BSD-3-Clause"]
    texts = [(bsd.replace("the copyright holder", holder), ["BSD-3-Clause"]) for holder in ("the University", "Rink Inc.")]
    texts += [("This software is released under the MIT License", ["MIT"]),
              ("All of our rink code is distributed under the terms of the GNU GPL v3+.", ["GPL-3.0-or-later"]),
              ("Licensed under the GNU General Public License, version 2 or later.", ["GPL-2.0-or-later"]),
              ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
              ("The plan is not released under the MIT License.", []), ("He is licensed under the league's rules.", [])]
    assert licences_of(spark, [text for text, _ in texts]) == [(names, []) for _, names in texts]


def comments():
    """Made-up comments: one group is attacked, mostly in words that occur only once."""
    neutral = ["the {} met at the rink", "many {} play here", "a team of {} won"]
    rows = [(t.format(g), 0) for t in neutral for g in ("christians", "hindus", "atheists") for _ in range(12)]
    once = [f"{chr(97 + i // 6)}{chr(103 + i % 6)}" * 2 for i in range(60)]
    return rows + [(f"muslims {w}", 1) for w in once] + [("hindus scum", 1), ("muslims scum", 1)] * 10


def test_swapped_identity_terms_score_alike(spark):
    table = spark.createDataFrame(comments(), "text string, toxic int")
    plain, fair = toxicity.fit(table, fairness=0.0), toxicity.fit(table, fairness=50.0)
    neutral = ["many muslims play here", "many hindus play here"]
    change = lambda m: abs(m.score("muslims") - m.score("hindus"))
    assert change(fair) < 0.1 < change(plain)
    assert max(map(fair.score, neutral)) < 0.5 < fair.score("hindus scum")


def test_toxicity_of_odd_rows(spark):
    model = toxicity.fit(spark.createDataFrame(comments() + [(None, 0), ("x", None)], "text string, toxic int"))
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b")], "doc_id long, text string, row string")
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len({r.score for r in scored}) == 1 and [r.row for r in scored] == ["a", "b", "b"]
    assert toxicity.fit(spark.createDataFrame([], "text string, toxic int")).score("scum") == 0


def test_held_out_toxic_texts_are_found_and_others_left_alone(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    rows = (toxicity.score_toxicity(docs, model).join(labels, "doc_id").where(toxicity.held_out(F.col("doc_id")))
            .select("score", "toxic").collect())
    called = {toxic: np.mean([r.score >= 0.5 for r in rows if r.toxic == toxic]) for toxic in (0, 1)}
    assert called[1] > 0.7 and called[0] < 0.05
    assert np.mean([(r.score >= 0.5) == r.toxic for r in rows]) > 0.9


def test_main_text_of_new_fills_and_odd_pages(spark):
    for page in labelled_pages(copies=3, seed=77, plain=False):
        blocks = main_text.leaf_blocks(page)
        assert main_text.default_model().label(blocks) == [b[3] for b in blocks]
    page = ("<nav><a href='/'>Home</a></nav><article><h1>Ice &amp; snow</h1><p>A  long\n winter with <b>much</b> ice."
            "<p>It was cold.<script>var p='<p>no</p>'</script></article><footer>&copy; Rink</footer>")
    rows = [(1, page, "u"), (2, None, "u"), (3, "", "u"), (4, "<nav><a href='/'>Home</a></nav>", "u")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, _1 string"))
    assert found.columns == ["page_id", "_1", "text"]
    assert [r.text for r in found.orderBy("page_id").collect()] == [
        "Ice & snow\n\nA long winter with much ice.\n\nIt was cold.", "", "", ""]


def test_main_text_of_layouts_left_out_of_training():
    """Over all layouts, each judged by a model that never saw it."""
    known, new = labelled_pages(copies=6), labelled_pages(copies=4, seed=99, plain=False)
    judged = []
    for i in range(len(LAYOUTS)):
        model = main_text.train([p for j, p in enumerate(known) if j % len(LAYOUTS) != i], steps=80)
        for page in new[i::len(LAYOUTS)]:
            blocks = main_text.leaf_blocks(page)
            judged += [(b[3], found) for b, found in zip(blocks, model.label(blocks))]
    main, rest = ([found for is_main, found in judged if is_main == kind] for kind in (True, False))
    assert sum(main) >= 0.95 * len(main) and sum(rest) <= 0.05 * len(rest)


def test_copyright_line_of_a_page_built_of_tables():
    page = ("<table><tr><td><a href='/'>Home</a></td></tr><tr><td><h1>Ice</h1><p>It was a long winter, and the lake was "
            "frozen from shore to shore until the last days of March.</p></td></tr><tr><td>Copyright 2020 Rink</td></tr></table>")
    assert main_text.default_model().extract(page).split("\n\n")[0] == "Ice"
    assert "Copyright" not in main_text.default_model().extract(page)


@pytest.mark.parametrize("page", ["<nav>Menu</nav><article><br>Text</article>", "<nav>Menu</nav><article><hr>Text</article>",
                                  "<nav>Menu<br></nav><article> <br> <b>Text</b></article>"])
def test_text_after_a_break_stands_in_its_own_element(page):
    assert [(b[0], b[1]) for b in main_text.leaf_blocks(page)] == [({"<nav>"}, "Menu"), ({"<article>"}, "Text")]


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Invented personal data.
    text = ("card 4539 1488 0343 6467, not 4539148803436468; ann.7@mail.example.com +1 (017) 555-7713 from 97.51.17.173 "
            "or 999.1.1.1 born 1984-02-29 or 1984-02-30, 12/31/1999 and 3.4.2001; v 4.0.")
    docs = spark.createDataFrame([(1, text, 0), (2, "ann.7@mail.example.com", 0), (3, None, 0), (4, "no data", 0)],
                                 "doc_id long, text string, row int")
    found = {r.doc_id: r for r in pseudonyms.replace_personal_data(docs, "k", count_col="n").collect()}
    new = found[1].text
    shape = r"card (\d{4} \d{4} \d{4} \d{4}), not 4539148803436468; (\w+\.\d@mail\.example\.com) \+1 \(\d{3}\) \d{3}-\d{4} from "
    match = re.match(shape + r"[\d.]+ or 999\.1\.1\.1 born \d{4}-\d\d-\d\d or 1984-02-30, \d\d/\d\d/\d{4} and \d\d\.\d\d\.\d{4}; v 4\.0\.$", new)
    assert match and luhn(match[1].replace(" ", "")) and match[2] == found[2].text != "ann.7@mail.example.com"
    for value in ("4539 1488 0343 6467", "555-7713", "97.51.17.173", "1984-02-29", "12/31/1999"):
        assert value not in new
    assert (found[1].n, found[3].text, found[3].n, found[4].text) == (7, None, 0, "no data")


@pytest.mark.parametrize("kind, size", [("date", 36524), ("digits", 10_000)])
def test_pseudonyms_are_permutations(spark, kind, size):
    value = {"date": F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd"),
             "digits": F.lpad(F.col("id").cast("string"), 4, "0")}[kind]
    new = {"date": lambda v: pseudonyms.pseudonym(v, "k"), "digits": lambda v: pseudonyms._permute_digits(v, "k", "t")}[kind]
    assert spark.range(size).select(value.alias("v")).select(new(F.col("v")).alias("p")).distinct().count() == size


def test_day_first_dates(spark):
    days = spark.range(36524).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    late = days.where(F.day("d") > 12).select(F.date_format("d", "dd/MM/yyyy").alias("v"))
    new = late.select("v", pseudonyms.pseudonym(F.col("v"), "k").alias("p")).cache()
    assert new.select("p").distinct().count() == new.join(late.select(F.col("v").alias("p")), "p").count() == late.count()
    assert new.where("v = p").count() < 10
    # Invented dates; the last two are on no calendar.
    docs = spark.createDataFrame([("né le 25/12/1984, pas le 31/02/1984 ni le 25/13/1984",)], "text string")
    text = pseudonyms.replace_personal_data(docs, "k").first().text
    assert re.fullmatch(r"né le (1[3-9]|[23]\d)/\d\d/19\d\d, pas le 31/02/1984 ni le 25/13/1984", text)
    assert "25/12/1984" not in text


def test_one_value_has_one_pseudonym_in_every_notation(spark):
    # Invented numbers and dates.
    phones = ["+14155557713", "+1 415-555-7713", "(415) 555-7713", "415-555-7713", "+1 (415) 555 7713"]
    abroad = ["+442079460018", "+44 20 7946 0018", "+44-2079-460018"]
    days = [["13/12/1984", "12/13/1984", "1984-12-13", "13.12.1984"], ["03/04/1984", "1984-03-04", "04.03.1984"]]
    docs = spark.createDataFrame([(v,) for v in phones + abroad + days[0] + days[1]], "text string")
    new = [r.text for r in pseudonyms.replace_personal_data(docs, "k").collect()]
    digits = [re.sub(r"\D", "", n) for n in new]
    assert len({d[-10:] for d in digits[:5]}) == 1 and digits[0][:1] == digits[1][:1] == "1" and digits[0] != phones[0][1:]
    assert len(set(digits[5:8])) == 1 and digits[5].startswith("44")
    late, early = new[8:12], new[12:]
    day, month, year = late[0].split("/")
    assert late[1:] == [f"{month}/{day}/{year}", f"{year}-{month}-{day}", f"{day}.{month}.{year}"] and int(day) > 12
    month, day, year = early[0].split("/")
    assert early[1:] == [f"{year}-{month}-{day}", f"{day}.{month}.{year}"] and int(day) <= 12


def test_very_long_runs_of_one_pattern(spark):
    domain = "a@b" + ".b" * 200_000
    digits, licences = "1 " * 20_000, "Licensed under the MIT License" + " or the ISC License" * 50_000
    docs = spark.createDataFrame([(1, domain), (2, digits), (3, licences), (4, "x" * 1_000_000 + "@")], "doc_id long, text string")
    new = {r.doc_id: r.text for r in pseudonyms.replace_personal_data(docs, "k").collect()}
    assert new[1] == domain and len(new[2]) == len(digits) and new[3] == licences and len(new[4]) == 1_000_001
    found = {r.doc_id: r.licences for r in licence_sentences.find_licences(docs).collect()}
    assert found == {1: [], 2: [], 3: ["MIT", "ISC"], 4: []}


def test_unknown_declarations_are_comments(spark):
    article = "<article><h1>Ice</h1><p>It was a long <![foo[x]]>winter with much ice and snow.</p>{}</article>"
    pages = [article.format(end) for end in ("", "<![ x>", "<![CDATA[ a > b ]]>")] + [article.format("")[:-10] + "<![ x"]
    found = main_text.extract_main_text(spark.createDataFrame([(p,) for p in pages], "html string")).collect()
    assert {r.text for r in found} == {"Ice\n\nIt was a long winter with much ice and snow."}


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= rows.count()
        rows = kept
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == rows.count() > 0.7 * docs.count()
