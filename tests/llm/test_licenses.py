"""Licence notices among made-up paragraphs."""

from __future__ import annotations

import re
import textwrap

import pytest

from bizlens.llm import licenses

from . import made


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(made.documents(spark, [*made.ODD, *((100 + i, made.text(i).replace(". ", ".\n"), "en", "a") for i in range(60))]))


def test_notices_are_named_and_other_text_is_not(spark, model):
    notices = [
        ("Released under the MIT License.", "MIT"), ("Licensed under the Apache License, version 2.0", "Apache-2.0"), ("licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("This programme is licensed under the GNU Lesser General Public License.", "LGPL"), ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("MIT License", "MIT"), ("The MIT License (MIT)", "MIT"),
        ("This code is licensed under GPLv3.", "GPL-3.0"), ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GPL-3.0"), ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
        ("are made available under the terms of the Eclipse Public License 2.0", "EPL-2.0"), ("Licensed under the MIT license.", "MIT"),
        ("All rights reserved.", "Proprietary"), ("Copyright (c) 2020 Acme. All rights reserved.", "Proprietary")]
    other = ["", "She got a licence to drive.", "The public version of this work is under way.", "Licensed", made.text(700), "word " * 20_000]
    rows = spark.createDataFrame([(p, want) for p, want in notices] + [(p, None) for p in other], "paragraph string, want string")
    found = licenses.find_notices(rows, model).collect()
    assert len(found) == len(notices) + len(other) - 1  # the empty paragraph has no words
    for r in found:
        assert (r.notice.licence if r.notice else None) == r.want, r.paragraph


def test_every_notice_is_found(spark, model):
    rows = spark.createDataFrame(licenses.NOTICES, "family string, licence string, paragraph string").withColumnRenamed("family", "want")
    assert [r.paragraph for r in licenses.find_notices(rows, model).collect() if r.notice is None or r.notice.family != r.want] == []


def test_texts_without_traces_hold_no_notice():
    for _, _, notice in licenses.NOTICES:
        words = re.findall(r"\w+", notice.lower())
        pairs = {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}
        assert sum(not re.search(licenses.TRACES, p) for p in pairs) / len(pairs) < licenses.LEAST_OVERLAP, notice


def test_every_text_teaches_what_is_no_notice(spark):
    """Made-up lines: all that are judged are examples, except those that may be notices."""
    lines = [f"Related terms of public work {i}" for i in range(1500)]
    docs = spark.createDataFrame([*enumerate(lines), *((2000 + i, notice) for i, (_, _, notice) in enumerate(licenses.NOTICES))], "doc_id long, text string")
    assert sorted(r.paragraph for r in licenses.other_lines(docs).collect()) == sorted(lines)


GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""


def test_wrapped_headers(spark, model):
    code = "import os\nx = 5\n"
    rows = [(None, None, None), (1, "", None), (2, code, None)]
    for header, family in ((GPL, "GPL"), (BSD, "BSD")):
        narrow = "\n\n".join(textwrap.fill(part, 45) for part in header.split("\n\n"))
        for text in (header, narrow):
            for mark in ("", "# ", " * "):
                marked = textwrap.indent(text, mark, lambda line: True)
                rows += [(len(rows), marked, family), (len(rows) + 1, f"{code}{mark}Copyright (C) 2020 Acme\n{marked}\n{code}", family)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, want string")
    found = {r.doc_id: r for r in licenses.notices_of_texts(docs, model).collect()}
    for i, text, want in rows:
        assert ([n.family for n in found[i].notices], found[i].n_notices) == ([want], 1) if want else i not in found, text


def test_lines_count_one_by_one(spark, model):
    text = f"{made.text(3)}\nReleased under the MIT License.\n{made.text(4)}\nReleased under the MIT License.\nAll rights reserved."
    row = licenses.notices_of_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert ([n.licence for n in row.notices], row.n_notices) == (["MIT", "Proprietary"], 3)
