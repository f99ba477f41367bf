import pytest

from corescope.llm import license_scan as ls

MIT = f"""/* Copyright (c) 2020 A. Person
 * {ls.SENTENCES['mit-permission'].partition(' without ')[0]}
 * without {ls.SENTENCES['mit-permission'].partition(' without ')[2]}:
 *
 * {ls.SENTENCES['mit-notice']}.
 * {ls.SENTENCES['mit-warranty'].upper()}. */"""
BSD = f"""{ls.SENTENCES['bsd-permission']}:
1. {ls.SENTENCES['bsd-source']}.
2. {ls.SENTENCES['bsd-binary']}.
"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


@pytest.mark.parametrize("text, want", [
    ("", []), ("No licence here, only copyright talk.", []),
    ("Some words\nReleased under the MIT License.\nmore", ["MIT"]),
    ("x\nLicensed under CC BY-NC 4.0\ny", ["CC-BY-NC-4.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ('Licensed under the Apache License, Version 2.0 (the "License");', ["Apache-2.0"]),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    (MIT, ["MIT"]), (BSD, ["BSD-2-Clause"]),
    (BSD + "3. " + ls.SENTENCES["bsd-names"].replace("*", "the Example Company", 1).replace("*", "its") + ".", ["BSD-3-Clause"]),
    (GPL, ["GPL-3.0-or-later"]), (GPL.replace("3", "2").replace(", or\n(at your option) any later version", ""), ["GPL-2.0"]),
    (BSD + MIT + "\nReleased under the MIT License.", ["BSD-2-Clause", "MIT"]),
    ("the licensed " * 20_000, []),
    ("This project is licensed under the MIT License - see the LICENSE file for details", ["MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0-only */", ["GPL-2.0-only"]),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os", ["LGPL-2.1-or-later"]),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
    ("SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause", ["GPL-2.0-or-later", "BSD-3-Clause"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not", ["MPL-2.0"]),
    ("Licensed under the MIT license or the GPL version 2 or later, at your choice", ["MIT", "GPL-2.0-or-later"]),
    (GPL.replace("Foundation,", "Foundation;"), ["GPL-3.0-or-later"]),
    ("1. Released under the GPL\n2. Published under the MIT Press imprint. Available under the GPL. 3 people wrote it.", []),
])
def test_licences(text, want):
    assert ls.licences(ls.sentence_ids(text))[0] == want


@pytest.mark.parametrize("text, want", [
    ("License: MIT", ["MIT"]), ("This code is under the MIT license", ["MIT"]), ("This work was done under MIT supervision", []),
    ("Licensed under the Creative Commons Attribution-ShareAlike License 4.0", ["CC-BY-SA-4.0"]),
    ("This file is not licensed under the MIT License", []), ("It is no longer available under the MIT License.", []),
    ("It is not only licensed under the MIT License.", ["MIT"]), ("If not, write to us. Licensed under the MIT License.", ["MIT"]),
    ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\n"
     "freely, subject to the following restrictions:\n\n1. The origin", ["Zlib"]),
    (ls.SENTENCES["isc-permission"].replace("and/or", "and"), ["ISC"]), (ls.SENTENCES["free-permission"] + ".", ["0BSD"]),
    ("Boost Software License - Version 1.0 - August 17th, 2003\n\n" + ls.SENTENCES["boost-permission"] + ", and to", ["BSL-1.0"]),
    ("To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to This Work.", ["CC0-1.0"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C)", ["GPL-3.0"]),
    ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
])
def test_opening_texts_labels_and_negations(text, want):
    assert ls.licences(ls.sentence_ids(text))[0] == want


@pytest.mark.parametrize("text, want", [
    (MIT, ["MIT"]), (BSD, ["BSD-2-Clause"]), (BSD + f"3. {ls.SENTENCES['bsd-names'].replace('*', 'Example, Inc.', 1).replace('*', 'its')}.", ["BSD-3-Clause"]),
])
def test_line_breaks_do_not_matter(text, want):
    assert ls.licences(ls.sentence_ids(" ".join(text.split())))[0] == want


def test_names_and_sentences_are_found():
    for licence, names in ls.NAMES.items():
        for name in [licence, *names]:
            assert ls.licences(ls.sentence_ids(f"This is distributed under the {name}."))[0] == [licence], name
    for name, text in ls.SENTENCES.items():
        assert ls.sentence_ids(text.replace("*", "one")) == [name]


def test_unused_sentences():
    assert ls.licences(["bsd-source", "mit-notice"]) == ([], ["bsd-source", "mit-notice"])


def test_all_rows(spark):
    rows = [(1, MIT, 1), (1, MIT, 1), (None, None, None), (2, "", 2)]
    got = ls.scan(spark.createDataFrame(rows, "doc_id long, text string, licenses int"))
    assert sorted((str(r.doc_id), r.licenses) for r in got.collect()) == [("1", ["MIT"]), ("1", ["MIT"]), ("2", []), ("None", [])]
    assert ls.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
