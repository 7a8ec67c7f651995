"""Licence notices in texts, recognised sentence by sentence.

A text is cut into sentences, each is normalised and looked up among known licence
sentences, and the identifiers found are matched, in order, against rules.  Sentences that
put something under a licence by name, and SPDX lines, are known by that name, whatever
stands around it.  A rule is
the sequence of sentences that make up a notice; longer rules win, so a full licence
text is reported once and not as its parts.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# SPDX identifiers and the names that notices give these licences, normalised.
NAMES = {
    "0BSD": ["0bsd", "bsd zero clause license"],
    "AGPL-3.0-only": ["gnu affero general public license version 3", "gnu affero general public license v3", "agpl v3", "agplv3", "agpl 3 0"],
    "AGPL-3.0-or-later": ["agpl 3 0 or later", "gnu affero general public license version 3 or later"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0", "apache license", "apache 2"],
    "BSD-2-Clause": ["bsd 2 clause license", "bsd 2 clause", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "bsd 3 clause", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license", "bsl 1 0"],
    "CC0-1.0": ["cc0 1 0", "cc0", "creative commons zero"],
    "EPL-2.0": ["eclipse public license version 2 0", "eclipse public license v 2 0", "eclipse public license 2 0", "epl 2 0"],
    "GPL-2.0-only": ["gnu general public license version 2", "gnu general public license v2", "gpl v2", "gplv2", "gpl 2 0"],
    "GPL-2.0-or-later": ["gpl 2 0 or later", "gnu general public license version 2 or later"],
    "GPL-3.0-only": ["gnu general public license version 3", "gnu general public license v3", "gpl v3", "gplv3", "gpl 3 0"],
    "GPL-3.0-or-later": ["gpl 3 0 or later", "gnu general public license version 3 or later"],
    "ISC": ["isc license", "isc"],
    "LGPL-2.1-only": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "lgpl v2 1", "lgpl 2 1"],
    "LGPL-2.1-or-later": ["lgpl 2 1 or later", "gnu lesser general public license version 2 1 or later"],
    "LGPL-3.0-only": ["gnu lesser general public license version 3", "gnu lesser general public license v3", "lgpl v3", "lgplv3", "lgpl 3 0"],
    "LGPL-3.0-or-later": ["lgpl 3 0 or later", "gnu lesser general public license version 3 or later"],
    "MIT": ["mit license", "mit"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "Unlicense": ["unlicense"],
    "Zlib": ["zlib license", "zlib"],
}

_GPL_TERMS = ("you can redistribute it and or modify it under the terms of the gnu general public license as published by "
              "the free software foundation")
# Identifier of a sentence: its wordings, normalised by `normalise`.
SENTENCES = {
    "mit-name": ["mit license", "the mit license", "the mit license mit"],
    "mit-notice": ["released under the mit license", "licensed under the mit license",
                   "this project is licensed under the mit license", "distributed under the mit license",
                   "this software is released under the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"],
    "mit-keep": ["the above copyright notice and this permission notice shall be included in all copies or substantial "
                 "portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited "
              "to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "apache-2-notice": ["licensed under the apache license version 2 0",
                        "licensed under the apache license version 2 0 the license",
                        "this project is licensed under the apache license version 2 0",
                        "released under the apache license version 2 0"],
    "apache-2-comply": ["you may not use this file except in compliance with the license"],
    "apache-2-copy": ["you may obtain a copy of the license at", "you may obtain a copy of the license at "
                      "http www apache org licenses license 2 0"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"],
    "bsd-names": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                  "promote products derived from this software without specific prior written permission"],
    "bsd-notice": ["released under the bsd license", "licensed under the bsd license"],
    "gpl-2-notice": ["this work is licensed under the gnu general public license version 2",
                     "licensed under the gnu general public license version 2",
                     "licensed under the gnu general public license v2 0"],
    "gpl-3-notice": ["this work is licensed under the gnu general public license version 3",
                     "licensed under the gnu general public license version 3",
                     "licensed under the gnu general public license v3 0"],
    # The notices have a colon or semicolon after "free software", version 2 also one after "Foundation".
    "gpl-free": ["this program is free software"],
    "gpl-terms": [_GPL_TERMS],
    **{f"gpl-{v}-later": [f"{start}{_GPL_TERMS} either version {v} of the license or at your option any later version"
                          for start in ("", "this program is free software ")] for v in (2, 3)},
    **{f"gpl-{v}-or-later": [f"either version {v} of the license or at your option any later version"] for v in (2, 3)},
    "gpl-2.1-or-later": ["either version 2 1 of the license or at your option any later version"],
    "library-free": ["this library is free software"],
    **{f"{kind}-terms": [_GPL_TERMS.replace("gnu general", f"gnu {name} general")]
       for kind, name in (("lgpl", "lesser"), ("agpl", "affero"))},
    **{f"{kind}-{v}-later": [f"{_GPL_TERMS.replace('gnu general', f'gnu {name} general')} either version "
                             f"{v.replace('.', ' ')} of the license or at your option any later version"]
       for kind, name, v in (("lgpl", "lesser", "2.1"), ("lgpl", "lesser", "3"), ("agpl", "affero", "3"))},
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "boost-grant": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
                    "and accompanying documentation covered by this license the software to use reproduce display distribute "
                    "execute and transmit the software and to prepare derivative works of the software and to permit third "
                    "parties to whom the software is furnished to do so all subject to the following"],
    "mpl-2-notice": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "mpl-notice": ["this source code form is subject to the terms of the mozilla public license v"],
    "version-2": ["2 0"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all "
                  "copies"],
    **{f"cc-{kind.replace(' ', '-')}-{version}": [
        f"{start} cc {kind} {version.replace('.', ' ')}"
        for start in ("licensed under", "this work is licensed under", "released under", "shared under")]
       for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd") for version in ("3.0", "4.0")},
    "cc0-notice": ["released under cc0 1 0", "licensed under cc0 1 0", "dedicated to the public domain under cc0 1 0"],
}

# Ordered sentences and the licence that they state.
RULES = [
    (["mit-grant", "mit-keep", "as-is"], "MIT"), (["mit-grant", "mit-keep"], "MIT"), (["mit-grant"], "MIT"),
    (["mit-notice"], "MIT"), (["mit-name", "mit-grant", "mit-keep", "as-is"], "MIT"),
    (["apache-2-notice", "apache-2-comply", "apache-2-copy"], "Apache-2.0"), (["apache-2-notice"], "Apache-2.0"),
    (["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"), (["bsd-notice"], "BSD"),
    (["gpl-2-notice"], "GPL-2.0-only"), (["gpl-3-notice"], "GPL-3.0-only"),
    *[(names, f"GPL-{v}.0-or-later") for v in (2, 3) for rest in ([f"gpl-{v}-later"], ["gpl-terms", f"gpl-{v}-or-later"])
      for names in (["gpl-free", *rest], rest)],
    (["mpl-2-notice"], "MPL-2.0"), (["mpl-notice", "version-2"], "MPL-2.0"), (["isc-grant"], "ISC"), (["cc0-notice"], "CC0-1.0"),
    (["unlicense"], "Unlicense"), (["boost-grant"], "BSL-1.0"),
    *[(names, f"{kind.upper()}-{v if '.' in v else v + '.0'}-or-later")
      for kind, v in (("lgpl", "2.1"), ("lgpl", "3"), ("agpl", "3"))
      for rest in ([f"{kind}-{v}-later"], [f"{kind}-terms", f"gpl-{v}-or-later"])
      for names in (["gpl-free", *rest], ["library-free", *rest], rest)],
    *[([f"named-{licence}"], licence) for licence in NAMES],
    *[([name], "CC-" + name[3:].upper()) for name in SENTENCES if re.match(r"cc-by", name)],
]

FOUND = "array<struct<licence:string,rule:string,start:int,end:int>>"

_KNOWN = {wording: name for name, wordings in SENTENCES.items() for wording in wordings}
_BY_FIRST: dict[str, list[tuple[list[str], str]]] = {}
for _names, _licence in sorted(RULES, key=lambda r: -len(r[0])):
    _BY_FIRST.setdefault(_names[0], []).append((_names, _licence))
_LONGEST = max(map(len, _KNOWN)) * 2
# A sentence ends at a mark before white space, or at an empty line.
_SENTENCE = re.compile(r"[^\W_](?:[^.!?:;\n]|[.!?:;](?!\s|$)|(?<=SPDX-License-Identifier):|\n(?!\s*\n))*")
_NOT_WORD = re.compile(r"[\W_]+")
_BY_NAME = {name: licence for licence, names in NAMES.items() for name in names}
_NAME = rf"(?:{'|'.join(sorted(_BY_NAME, key=len, reverse=True))})\b"
_SPDX = re.compile(r"(?:^| )spdx license identifier (.*)")
_HINT = re.compile(r"(?i)spdx|\b(?:under|by)\b")  # most sentences have neither and need no closer look
_UNDER = re.compile(r"\b(?:licensed|released|distributed|available|published|provided|covered|shared)(?: \w+)? (?:under|by)"
                    rf"(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)? ({_NAME})")


def normalise(sentence: str) -> str:
    """Lower-case words and numbers with single spaces between them."""
    return _NOT_WORD.sub(" ", sentence.lower()).strip()


def _named(sentence: str) -> list[str]:
    """The licences that a normalised sentence puts something under by name."""
    sentence = sentence.replace("licence", "license")
    spdx = _SPDX.search(sentence)
    names = re.findall(_NAME, spdx[1]) if spdx else _UNDER.findall(sentence)
    return [f"named-{_BY_NAME[name]}" for name in names]


def _known_sentences(text: str) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of the known sentences in order."""
    found = []
    for match in _SENTENCE.finditer(text):
        start, end = match.span()
        if end - start <= _LONGEST and (name := _KNOWN.get(normalise(match[0]))):
            found.append((name, start, end))
            continue
        known = len(found)
        if "\n" in match[0]:  # lines without a mark at their end, such as headings
            at = start
            for line in match[0].split("\n"):
                words = normalise(line) if len(line) <= _LONGEST or "SPDX" in line else ""
                names = [_KNOWN[words]] if words in _KNOWN else _named(words) if "spdx" in words else []
                found += [(name, at, at + len(line)) for name in names]
                at += len(line) + 1
        if len(found) == known and _HINT.search(match[0]):
            found += [(name, start, end) for name in _named(normalise(match[0]))]
    return found


def find_licences(text: str | None) -> list[dict]:
    """The licence notices of a text in order: licence, rule, and their place in characters.

    NULL, empty texts and texts without a notice give an empty list.  Other sentences may
    stand between those of a notice, such as numbered headings."""
    sentences = _known_sentences(text) if text else []
    found, at = [], 0
    while at < len(sentences):
        for names, licence in _BY_FIRST.get(sentences[at][0], []):
            run = sentences[at:at + len(names)]
            if [s[0] for s in run] == names:
                found.append({"licence": licence, "rule": "+".join(names), "start": run[0][1], "end": run[-1][2]})
                at += len(names)
                break
        else:
            at += 1
    return found


def licences_column(text: Column) -> Column:
    """:func:`find_licences` of a text column; an empty array where there are none."""
    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([find_licences(t) for t in texts], dtype=object)

    return found(text)
