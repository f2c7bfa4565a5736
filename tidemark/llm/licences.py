"""Recognise licences from the sentences that state them.

A text is normalised (letters and digits in lower case, single spaces) but keeps its line and sentence
ends, and known licence sentences are searched between them. What remains of a text is a short sequence
of sentence identifiers. Ordered rules then name the licences: a rule fits where its identifiers occur in its order,
and takes them out, so a rule for a shorter licence does not fit again inside a longer one.

Everything happens within the row that holds the text, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licences by SPDX identifier: the identifier of the sentences that name them, and their names.
NAMED = {
    "MIT": ("mit-line", ["MIT License", "MIT"]),
    "Apache-2.0": ("apache-2-line", ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0"]),
    "BSD-3-Clause": ("bsd-3-line", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License']),
    "BSD-2-Clause": ("bsd-2-line", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License']),
    "0BSD": ("bsd-0-line", ["BSD Zero Clause License", "Zero-Clause BSD License"]),
    "ISC": ("isc-line", ["ISC License"]),
    "AGPL-3.0-or-later": ("agpl-3-later", []),
    "AGPL-3.0-only": ("agpl-3-line", []),
    "LGPL-3.0-or-later": ("lgpl-3-later", []),
    "LGPL-3.0-only": ("lgpl-3-line", []),
    "LGPL-2.1-or-later": ("lgpl-2.1-later", []),
    "LGPL-2.1-only": ("lgpl-2.1-line", []),
    "GPL-3.0-or-later": ("gpl-3-later", []),
    "GPL-3.0-only": ("gpl-3-line", []),
    "GPL-2.0-or-later": ("gpl-2-later", []),
    "GPL-2.0-only": ("gpl-2-line", []),
    "MPL-2.0": ("mpl-2-line", ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0"]),
    "EPL-2.0": ("epl-2-line", ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0"]),
    "BSL-1.0": ("bsl-1-line", ["Boost Software License, Version 1.0", "Boost Software License 1.0"]),
    "Unlicense": ("unlicense-line", ["Unlicense"]),
    "CC0-1.0": ("cc0-line", ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"]),
}
_CC = {
    "NC-ND": "NonCommercial-NoDerivatives",
    "NC-SA": "NonCommercial-ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
    "": "",
}
for _short, _long in _CC.items():
    _code, _terms = "-".join(filter(None, ["BY", _short])), "-".join(filter(None, ["Attribution", _long]))
    NAMED[f"CC-{_code}-4.0"] = f"cc-{_code.lower()}-4-line", [f"CC {_code} 4.0", f"Creative Commons {_terms} 4.0 International License", f"Creative Commons {_terms} 4.0 International", f"Creative Commons {_terms} 4.0 License"]

#: How a text says that it is under a named licence; all forms count as "licensed under".
_UNDER = "^(?:this (?:project|work|software|program|library|package|file|code) is )?(?:licensed|released|distributed) under (?:the )?(?:terms of (?:the )?)?"

#: Sentences of common licences and licence notices, by identifier.
SENTENCES = {
    "apache-2-head": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License', 'Licensed under the Apache License, Version 2.0 (the "License")'],
    "apache-2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"],
    "apache-2-text": ["Apache License Version 2.0, January 2004"],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
        "and/or other materials provided with the distribution"
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission"
    ],
    "isc-grant": [
        f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies"
        for both in ("and/or", "and")
    ],
    "bsd-0-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "gpl-2-text": ["GNU General Public License Version 2, June 1991"],
    "gpl-3-text": ["GNU General Public License Version 3, 29 June 2007"],
    "lgpl-2.1-text": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "lgpl-3-text": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "agpl-3-text": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "mpl-2-line": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "epl-2-line": ["Eclipse Public License - v 2.0"],
    "bsl-1-line": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "unlicense-line": ["This is free and unencumbered software released into the public domain"],
    "cc0-line": ["CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal"],
    "rights-reserved": ["All rights reserved"],
}
# The copyright line of a BSD text reserves all rights, which the text then grants.
SENTENCES["bsd-grant"].append("All rights reserved. " + SENTENCES["bsd-grant"][0])
for _short, _long, _version, _full in [("gpl-2", "General", "2", "2.0"), ("gpl-3", "General", "3", "3.0"), ("lgpl-2.1", "Lesser General", "2.1", "2.1"), ("lgpl-3", "Lesser General", "3", "3.0"), ("agpl-3", "Affero General", "3", "3.0")]:
    _name, _family = f"GNU {_long} Public License", _short.split("-")[0].upper()
    _only, _later = f"{_family}-{_full}-only", f"{_family}-{_full}-or-later"
    _versions = [f"{_name}{x}" for v in {_version, _full} for x in (f", version {v}", f" v{v}", f" {v}")] + [f"{_family}{x}{_version}" for x in ("v", " v", " ")]
    NAMED[_only][1].extend(_versions)
    NAMED[_later][1].extend(f"{x} or{any_} later" for x in _versions for any_ in ("", " any"))
    _free = [f"This {x} is free software: you can redistribute it and/or modify it under the terms of " for x in ("program", "library", "software", "file")]
    SENTENCES[f"{_short}-later"] = [f"{x}the {_name} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version" for x in _free]
    SENTENCES[f"{_short}-line"] = [f"{x}{y} as published by the Free Software Foundation" for x in _free for y in (f"the {_name} version {_version}", f"version {_version} of the {_name}")]
    SENTENCES[f"{_short}-line"] += [f"SPDX-License-Identifier: {_family}-{_full}"]
    SENTENCES[f"{_short}-later"] += [f"SPDX-License-Identifier: {_family}-{_full}+"]
for _licence, (_id, _names) in NAMED.items():
    SENTENCES.setdefault(_id, []).extend([f"SPDX-License-Identifier: {_licence}", *(f"Licensed under {name}" for name in _names)])

#: Licence and the sentences that state it, in the order in which the rules are tried.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2-head", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-head"]),
    ("Apache-2.0", ["apache-2-text"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["bsd-0-grant"]),
    # The full text of a GNU licence ends with a sample notice for programs.
    *((licence, [f"{short}-text", *sample]) for licence, short in [("AGPL-3.0-only", "agpl-3"), ("LGPL-3.0-only", "lgpl-3"), ("LGPL-2.1-only", "lgpl-2.1"), ("GPL-3.0-only", "gpl-3"), ("GPL-2.0-only", "gpl-2")] for sample in ([f"{short}-later"], [])),
    *((licence, [line]) for licence, (line, _) in NAMED.items()),
    ("All-Rights-Reserved", ["rights-reserved"]),
]


def _plain(sentence: str) -> str:
    return re.sub(_UNDER, "licensed under ", re.sub(r"[\W_]+", " ", sentence.lower()).strip())


def _search(known: dict[str, str]) -> str:
    """A pattern for every known sentence that stands between line or sentence ends, the longest first."""
    by_word = defaultdict(list)
    for sentence in sorted(known, key=len, reverse=True):
        named = sentence.removeprefix("licensed under ")
        first, rest = (_UNDER[1:], named) if named != sentence else re.match("([^ ]*)(.*)", sentence).groups()
        by_word[first].append(rest)
    found = "|".join(f"{first}(?:{'|'.join(rests)})" for first, rests in by_word.items())
    return r"(?:^ ?|\n)(" + found.replace(" ", r"[ \n]") + r")(?= ?\z|\n)"


def _with_ends(text: Column) -> Column:
    """Words in lower case with a space between them, or a line feed where a line or sentence ends."""
    ended = F.regexp_replace(F.lower(text), r"[.!?](?=\s)", "\n")
    return F.regexp_replace(F.regexp_replace(ended, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")


def scan_licences(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """The licences that each whole text states.

    A known sentence is found where it begins and ends with a line or a sentence (``. ! ?`` before white space). It may run over
    several lines, also behind comment signs.

    A notice that reserves all rights counts as ``All-Rights-Reserved``.

    Returns one row per row of ``docs``: ``doc_id``, ``sentences`` (known identifiers in text order) and
    ``licences`` (in the order of the rules, each once). Both are empty for a null or empty text.
    """
    known = {_plain(text): name for name, texts in sentences.items() for text in texts}
    names_of = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    text = _with_ends(F.coalesce(F.col("text").cast("string"), F.lit("")))
    hits = F.regexp_extract_all(text, F.lit(_search(known)), F.lit(1))
    found = docs.select("doc_id", F.transform(hits, lambda hit: names_of[F.regexp_replace(F.translate(hit, "\n", " "), _UNDER, "licensed under ")]).alias("sentences"))

    # One letter stands for each identifier. A rule of several allows others between them and is tried as often as its first
    # one occurs; a rule of one takes out all at once.
    letters = {name: chr(0xE000 + i) for i, name in enumerate(sentences)}
    letter_of = F.create_map(*(F.lit(x) for pair in letters.items() for x in pair))
    tries = []
    for name, ids in rules:
        own = [letters[i] for i in ids]
        pattern = "^" + "".join(f"([^{x}]*+){x}" for x in own) if len(own) > 1 else own[0]
        rest = "".join(f"${k + 1}" for k in range(len(own))) if len(own) > 1 else ""
        often = F.size("sentences") - F.size(F.array_remove("sentences", ids[0]))
        tries.append(F.array_repeat(F.struct(F.lit(name).alias("name"), F.lit(pattern).alias("pattern"), F.lit(rest).alias("rest")), often if len(own) > 1 else F.least(often, F.lit(1))))
    tries = F.flatten(F.array(*tries))
    start = F.struct(F.array_join(F.transform("sentences", lambda i: letter_of[i]), "").alias("left"), F.array().cast("array<string>").alias("names"))

    def attempt(state: Column, rule: Column) -> Column:
        fits = F.rlike(state["left"], rule["pattern"])
        return F.when(
            fits, F.struct(F.regexp_replace(state["left"], rule["pattern"], rule["rest"]).alias("left"), F.array_append(state["names"], rule["name"]).alias("names"))
        ).otherwise(state)

    names = F.when(F.size("sentences") > 0, F.array_distinct(F.aggregate(tries, start, attempt)["names"]))
    return found.select("doc_id", "sentences", F.coalesce(names, F.array().cast("array<string>")).alias("licences"))
