"""Licences that texts state, recognised by their sentences.

A text is reduced to plain words, and the sentences that licences are made of
are looked up at every word of it, as are notices, which name a licence. What
remains of a text is a sequence of sentence identifiers; ordered rules turn runs
of them into licences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentences of licence texts; ``*`` stands for up to twelve words.
SENTENCES = {
    "mit-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": (
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the "
        "warranties of merchantability, fitness for a particular purpose and noninfringement"
    ),
    "isc-permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-first-permission": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "free-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit-free-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so"
    ),
    "zlib-permission": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions"
    ),
    "boost-permission": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, and "
        "transmit the Software"
    ),
    "postgresql-permission": (
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and "
        "without a written agreement is hereby granted"
    ),
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "cc0-waiver": (
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
        "Affirmer's Copyright and Related Rights"
    ),
    "cc0-notice": "To the extent possible under law, * waived all copyright and related or neighboring rights to",
    "cc0-deed": "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "epl-title": "Eclipse Public License v 2.0 The accompanying program is provided under the terms of this Eclipse Public License",
    "ofl-title": "SIL Open Font License Version 1.1 26 February 2007",
    "artistic-title": "The Artistic License 2.0 Copyright",
    "wtfpl-title": "Do What The Fuck You Want To Public License",
    "bsd-permission": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-names": (
        "Neither the name of * nor the names of * contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission"
    ),
    "public-domain": "This is free and unencumbered software released into the public domain",
    "all-rights-reserved": "All rights reserved",
}
#: Runs of sentences that make a licence, the most demanding first.
RULES = [
    ("BSD-4-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-permission", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-permission", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-permission", "mit-notice"]),
    ("MIT-0", ["mit-free-permission"]),
    ("ISC", ["isc-permission"]),
    ("ISC", ["isc-first-permission"]),
    ("0BSD", ["free-permission"]),
    ("Zlib", ["zlib-permission"]),
    ("BSL-1.0", ["boost-permission"]),
    ("PostgreSQL", ["postgresql-permission"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-deed"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-2.0", ["gpl-2-title"]),
    ("GPL-3.0", ["gpl-3-title"]),
    ("LGPL-2.1", ["lgpl-2-title"]),
    ("LGPL-3.0", ["lgpl-3-title"]),
    ("AGPL-3.0", ["agpl-3-title"]),
    ("EPL-2.0", ["epl-title"]),
    ("OFL-1.1", ["ofl-title"]),
    ("Artistic-2.0", ["artistic-title"]),
    ("WTFPL", ["wtfpl-title"]),
    ("Unlicense", ["public-domain"]),
    ("all rights reserved", ["all-rights-reserved"]),
]
#: Names that notices call licences by, besides their identifiers.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0"],
    "MPL-2.0": [
        "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0",
    ],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "Zlib": ["zlib License"],
    "PostgreSQL": ["PostgreSQL License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal"],
}
for _name, _short, _versions in [("", "GPL", "23"), ("Lesser ", "LGPL", ["2.1", "3"]), ("Affero ", "AGPL", "3")]:
    for _v in _versions:
        _id = f"{_short}-{_v if '.' in _v else _v + '.0'}"
        _full, _fsf = f"GNU {_name}General Public License", "as published by the Free Software Foundation"
        _names = [_id] + [f"{_full}{a}{_v}{b}" for a in (" version ", " v", " ") for b in ("", ".0")]
        _names += [f"{gnu}{_short}{a}{_v}{b}" for gnu in ("", "GNU ") for a in (" version ", " v", "v", " ") for b in ("", ".0")]
        _names += [f"{_full} {_fsf}, {either}version {_v} of the License" for either in ("", "either ")]
        NAMES[_id] = _names[1:]
        NAMES[f"{_id}-only"] = [f"{n} only" for n in _names]
        NAMES[f"{_id}-or-later"] = [f"{n} or {b}" for n in _names for b in ("later", "any later version", "(at your option) any later version")]
_RIGHTS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for _parts in ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]:
    for _v in ["1.0", "2.0", "2.5", "3.0", "4.0"]:
        _bare = f"Creative Commons {'-'.join(_RIGHTS[p] for p in _parts.split('-'))}"
        _full = f"{_bare} {_v}"
        NAMES[f"CC-{_parts}-{_v}"] = [f"CC {_parts} {_v}", _full, f"{_bare} License {_v}", f"{_full} License", f"{_full} International License", f"{_full} International"]

#: Names that begin like a licence's and are none.
OTHER_NAMES = ["MIT Press"]

_WORD = re.compile(r"[^\W_]+")
#: Where a sentence ends, but not after the v of a version; and numbers of list items.
_END = re.compile(r"(?<=\S)(?<!\bv)(?<!\bver)[.!?](?=\s|$)|(?<!version)\n[ \t]*\d{1,3}[.)](?=\s)")
_SPDX = re.compile(r"spdx-license-identifier:[ \t]*([(\w][\w.+()-]*(?:[ \t]+(?:and|or|with)[ \t]+[(\w][\w.+()-]*)*)")


def plain(text: str) -> str:
    """Lower-case words parted by single spaces."""
    return " ".join(_WORD.findall(text.lower()))


_LICENCES = {plain(name): licence for licence, names in NAMES.items() for name in [licence, *names]} | dict.fromkeys(map(plain, OTHER_NAMES))
_NAME = re.compile(rf" ({'|'.join(sorted(_LICENCES, key=len, reverse=True))})(?!\S)")
#: What may stand between two names of one notice.
_JOINT = re.compile(r"(?: licen[cs]es?)?(?: and| or){1,2}(?: the| an?)?(?!\S)")
_NOTICE = (
    r"(?:(?:licensed|released|distributed|published|available|provided) under|under the terms of|subject to|spdx license identifier)"
    r"(?: (?:the|an?|terms|and|conditions|of|either|both))*"
)
#: A notice that may as well speak of something else: here the word licence must stand in or behind the name.
_WEAK = r"(?:is|are|be|code|software|project|library|file|work) under(?: (?:the|an?))?"
#: What turns a notice into its opposite, up to two words before it.
_NEGATED = re.compile(r"(?:^| )(?:not|never|nor|cannot|no longer|isn t|aren t|wasn t)(?! only)(?: [^ .]+){0,2} ?$")
_LABEL = re.compile(r"\blicen[cs]e[ \t]*[:=][ \t]*(?=\w)")
_KNOWN = re.compile(
    "(?<!\\S)(?:"
    + "|".join(f"(?P<{name.replace('-', '_')}>{r'(?: \S+){1,12} '.join(map(plain, text.split('*')))})" for name, text in SENTENCES.items())
    + rf"|(?P<notice>{_NOTICE})|(?P<weak>{_WEAK}))(?!\S)"
)
#: Every known sentence holds one of these, so texts without are passed over.
SIGNS = ["licen", "permi", "copyright", "warrant", "redistribution", "endorse", "unencumbered", "reserved", "under", "subject", "acknowledgement", "affirmer", "public domain"]


def _split_expression(found: re.Match) -> str:
    """A notice for each licence of an SPDX expression; exceptions to a licence are none."""
    names = re.split(r"\s+(?:and|or)\s+", re.sub(r"\s+with\s+\S+", "", found[1]))
    return "".join(f" spdx license identifier {name} . " for name in names)


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences of a text in their order, and of the
    licences that its notices name. Line breaks and marks don't matter, but a
    name ends with its sentence."""
    low = text.lower()
    if not any(sign in low for sign in SIGNS):
        return []
    low = re.sub(r"(?<=\d)\+", " or later ", _SPDX.sub(_split_expression, low))
    low = _LABEL.sub("spdx license identifier ", low)
    words = " . ".join(map(plain, _END.split(low)))
    found, at = [], 0
    while known := _KNOWN.search(words, at):
        at = known.end()
        if known.lastgroup not in ("notice", "weak"):
            found.append(known.lastgroup.replace("_", "-"))
            continue
        if _NEGATED.search(words, max(0, known.start() - 60), known.start()):
            continue
        if known.lastgroup == "weak" and not ((name := _NAME.match(words, at)) and re.match(r".*licen[cs]e", words[name.start() : name.end() + 8])):
            continue
        joint = known
        while joint and (name := _NAME.match(words, joint.end())):
            at = name.end()
            if licence := _LICENCES[name[1]]:
                found.append(f"notice:{licence}")
            joint = _JOINT.match(words, at)
    return found


def licences(ids: list[str]) -> tuple[list[str], list[str]]:
    """Licences in the order in which they begin, each once, and the sentences no rule has used."""
    found, left = [], list(enumerate(ids))
    for licence, run in RULES:
        at = 0
        while at + len(run) <= len(left):
            if [name for _, name in left[at : at + len(run)]] == run:
                found.append((left[at][0], licence))
                del left[at : at + len(run)]
            else:
                at += 1
    found += [(at, name.removeprefix("notice:")) for at, name in left if name.startswith("notice:")]
    return list(dict.fromkeys(licence for _, licence in sorted(found))), [name for _, name in left if not name.startswith("notice:")]


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences, unused`` for every row of ``docs``: the
    licences that the text states, the identifiers of its licence sentences,
    and those of them that make no licence. A null or empty text has none.
    Repeated rows give equal rows; other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.string())
        for batch in batches:
            ids = [sentence_ids(text.as_py() or "") for text in batch.column("text")]
            named = [licences(each) for each in ids]
            columns = [pa.array(c, lists) for c in ([a for a, _ in named], ids, [b for _, b in named])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "licenses", "sentences", "unused"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, licenses array<string>, sentences array<string>, unused array<string>"
    )
