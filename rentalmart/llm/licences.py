"""Recognise licences by their sentences.

Known licence sentences in a text, apart from case, punctuation, comment marks
and line breaks, become identifiers. They may start and end at a line or a
sentence, since a notice often follows a line without a full stop. The
identifiers, in text order, are then matched against rules, the more specific
licence first. A rule uses up its sentences, so a text may carry several
licences, but no sentence counts for two.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from rentalmart.llm.batches import map_slices

# Identifier: the sentence as licence texts and notices have it, with {name} for any name of up to twelve words.
SENTENCES = {
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software."],
    "isc-grant": [f"Permission to use, copy, modify, {last} distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies." for last in ("and/or", "and")],
    "apache-2-notice": ["Licensed under the Apache License, Version 2.0.",
                        "Licensed under the Apache License, Version 2.0 (the \"License\");",
                        "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\");",
                        "Apache License Version 2.0, January 2004"],
    "apache-2-use": ["You may not use this file except in compliance with the License."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-names": ["Neither the name of {name} nor the names of its contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission."],
    "gpl-warranty": ["See the GNU General Public License for more details."],
    "mpl-2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                     "Mozilla Public License Version 2.0"],
    "cc-by-nc-notice": ["Licensed under CC BY-NC 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                        "License."],
    "cc-by-notice": ["Licensed under CC BY 4.0.",
                     "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-notice": ["Licensed under CC BY-SA 4.0.",
                        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                        "License."],
    "cc0-notice": ["Licensed under CC0 1.0.", "To the extent possible under law, the author has waived all copyright "
                   "and related or neighboring rights to this work."],
    "all-rights": ["All rights reserved."],
}

# Names of licences in notices such as "Licensed under the MIT License" or "This project is released under MIT".
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache License v2.0", "Apache 2"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
}

# Licences of the GNU project by identifier, name and version; their notices differ in nothing else.
GNU = [("GPL", "General", "2", "2.0"), ("GPL", "General", "3", "3.0"), ("LGPL", "Library General", "2", "2.0"),
       ("LGPL", "Lesser General", "2.1", "2.1"), ("LGPL", "Lesser General", "3", "3.0"),
       ("AGPL", "Affero General", "3", "3.0")]
for _short, _kind, _version, _full in GNU:
    _terms = ("{name} is free software: you can redistribute it and/or modify it under the terms of the GNU "
              f"{_kind} Public License")
    _published = "as published by the Free Software Foundation"
    SENTENCES[f"{_short}-{_full}-or-later"] = [
        f"{_terms} {_published}, either version {_version} of the License, or (at your option) any later version."]
    SENTENCES[f"{_short}-{_full}-only"] = [
        f"{_terms} {_published}, version {_version} of the License.", f"{_terms} {_published}; version {_version}.",
        f"{_terms} version {_version} {_published}.", f"{_terms}, version {_version}, {_published}."]

    SENTENCES[f"{_short}-{_full}-text"] = [f"GNU {_kind} Public License Version {_version}, {{name}}"]
    NAMES[f"{_short}-{_full}-only"] = [
        f"GNU {_kind} Public License{version}" for version in (f", version {_version}", f" v{_full}", f" v{_version}")] + [
        f"{_short}v{_version}", f"{_short} v{_version}", f"{_short}-{_full}"]

ALL_RIGHTS = "all-rights-reserved"

# Licence: the identifiers it needs next to one another, in this order. Earlier rules go first.
RULES = [
    ("BSD-3-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    *[(f"{short}-{full}-{later}", [f"{short}-{full}-{later}"])
      for short, _, _, full in GNU for later in ("or-later", "only")],
    ("Apache-2.0", ["apache-2-notice", "apache-2-use"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    *[(f"{short}-{full}-only", [f"{short}-{full}-text"]) for short, _, _, full in GNU],
    *[(licence, [f"{licence}-named"]) for licence in NAMES],
    (ALL_RIGHTS, ["all-rights"]),
]
LICENCES = list(dict.fromkeys(licence for licence, _ in RULES))
RULES += [(licence, [f"{licence}-spdx"]) for licence in LICENCES if licence != ALL_RIGHTS]

UNKNOWN = "unknown"
_HINT = re.compile(r"licen[sc]|copyright|permi(?:ssion|tted)|redistribut|endorse|rights reserved", re.I)
_SENTENCE_END = re.compile(r"(?<=[.:;!?])\s+|\n\s*\n")
_NOT_WORD = re.compile(r"[^\w]+")
# Comment marks and list numbers at the start of a line.
_LINE_MARKS = re.compile(r"^[^\w\n(]*(?:(?:dnl|rem)\b[^\w\n]*)?(?:\(?[0-9a-z][.)][\x20\t]+)?", re.I | re.M)


def normalise(sentence: str) -> str:
    """Lower case, with every run of characters that are neither letters nor digits as one space."""
    return _NOT_WORD.sub(" ", sentence).strip().lower()


def _pattern(sentence: str) -> str:
    """Pattern of a sentence among normalised lines; a name that it starts with is within one line."""
    parts = [normalise(part).replace(" ", r"[ \n]") for part in sentence.split("{name}")]
    if len(parts) == 1:
        return parts[0]
    before, after = parts
    name = r"\w+(?:[ \n]\w+){0,11}?" if before else r"\w+(?: \w+){0,11}?"
    return (before and before + r"[ \n]") + name + (after and r"[ \n]" + after)


def _notice(names: list[str]) -> str:
    """Pattern of a notice that names a licence, also with a pointer to the licence's file at the end."""
    names = "|".join(normalise(name).replace(" ", r"[ \n]") for name in names)
    return (r"(?:\w+(?: \w+){0,5}[ \n](?:is|are)[ \n](?:\w+ )?)?(?:licen[sc]ed|released|distributed|available|published)[ \n]under"
            rf"(?:[ \n](?:the|terms|of|a))*[ \n](?:{names})(?:[ \n]licen[sc]e)?(?:[ \n]see(?:[ \n]\w+){{1,9}})?")


# Longer sentences first, as some start with a shorter one; those that start with a name last.
_ORDERED = sorted(((text, name) for name, texts in SENTENCES.items() for text in texts),
                  key=lambda x: (x[0].startswith("{name}"), -len(x[0])))
_PATTERNS = ([(_pattern(f"SPDX-License-Identifier: {licence}"), f"{licence}-spdx") for licence in LICENCES]
             + [(_pattern(text), name) for text, name in _ORDERED]
             + [(_notice(names), f"{licence}-named") for licence, names in NAMES.items()])
_KNOWN = re.compile(r"(?<=\n)(?:" + "|".join(f"({pattern})" for pattern, _ in _PATTERNS) + r")(?=\n)")
_SPDX = re.compile(r"SPDX-License-Identifier:([^\n]*)", re.I)
_OLD_SPDX = re.compile(r"((?:A|L)?GPL-\d\.\d)(\+?)", re.I)


def _spdx_lines(match: re.Match) -> str:
    """An SPDX line for each licence of an expression, without exceptions, in today's names."""
    names = re.findall(r"(?<![\w.-])(?!(?:and|or)\b)[a-z0-9][\w.+-]*", re.sub(r"\bwith\s+\S+", "", match[1], flags=re.I), re.I)
    names = [f"{old[1]}-{'or-later' if old[2] else 'only'}" if (old := _OLD_SPDX.fullmatch(name)) else name for name in names]
    return "\n\n".join(f"SPDX-License-Identifier: {name}" for name in names)


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the licence sentences of a text, in order.

    A sentence that speaks of licences without having a known one in it gives ``unknown``.
    """
    if not _HINT.search(text):
        return []
    lines, at, hints = [""], 1, []
    for sentence in _SENTENCE_END.split(_SPDX.sub(_spdx_lines, _LINE_MARKS.sub("", text))):
        start = at
        for line in filter(None, map(normalise, sentence.split("\n"))):
            lines.append(line)
            at += len(line) + 1
        if _HINT.search(sentence):
            hints.append((start, at))
    known = [(*m.span(), _PATTERNS[m.lastindex - 1][1]) for m in _KNOWN.finditer("\n".join([*lines, ""]))]
    found, i = [(start, name) for start, _, name in known], 0
    for start, end in hints:
        while i < len(known) and known[i][1] <= start:
            i += 1
        if i == len(known) or known[i][0] >= end:
            found.append((start, UNKNOWN))
    return [name for _, name in sorted(found)]


def match_rules(ids: list[str]) -> list[str]:
    """Licences whose rules match a sequence of identifiers, in text order.

    "All rights reserved" counts only where no licence is found. Of "only" and
    "or later" for one GNU licence, the first in the text counts, since the
    licence's own text has a sample notice at its end.
    """
    left, places = list(ids), []
    for licence, needed in RULES:
        at = 0
        while at + len(needed) <= len(left):
            if left[at:at + len(needed)] == needed:
                places.append((at, licence))
                left[at:at + len(needed)] = [None] * len(needed)
            at += 1
    found = {}
    for _, licence in sorted(places):
        found.setdefault(licence.removesuffix("-only").removesuffix("-or-later"), licence)
    return [licence for licence in found.values() if licence != ALL_RIGHTS or len(found) == 1]


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences of every text: ``doc_id``, ``licences``, ``sentences`` and ``n_unknown``.

    ``licences`` names each licence once, in text order; ``sentences`` lists the
    identifiers found. A text without any, a null or an empty one has empty lists.
    """
    def make():
        def work(rows):
            ids = [sentence_ids(text or "") for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "licences": [match_rules(x) for x in ids], "sentences": ids,
                    "n_unknown": [x.count(UNKNOWN) for x in ids]}
        return work

    return map_slices(docs.select("doc_id", "text"),
                      "doc_id long, licences array<string>, sentences array<string>, n_unknown long", make)
