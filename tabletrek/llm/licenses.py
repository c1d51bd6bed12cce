"""Licence recognition by sequences of known sentences.

A known sentence is found where its words stand from the beginning of a line or
sentence to the end of one, whatever marks and line breaks are between them. What
is announced to be under a licence may have any name. A
licence is recognised where its sentences stand in order.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalised(sentence: str) -> str:
    """Lower-case words and numbers alone, single-spaced."""
    return " ".join(re.findall(r"\w+", sentence.lower()))


#: Sentences that announce or make up licences.
SENTENCES = {
    "mit-release": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-licensed": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
}

#: Licences with the sentences that must stand in this order; other sentences may stand between.
RULES = (
    ("MIT", ("mit-release",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-licensed",)),
    ("Apache-2.0", ("apache-header", "apache-compliance")),
    ("GPL-3.0", ("gpl3-work",)),
    ("GPL-3.0", ("gpl-free", "gpl-hope")),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
)

#: Names that licences go by in announcements such as "Licensed under the ...".
NAMES = {
    "MIT": ("MIT License", "MIT"), "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause"), "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"), "Unlicense": ("Unlicense",), "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0", "CC0-1.0", "CC0"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "MPL 1.1"), "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"), "Zlib": ("zlib License", "Zlib"),
    "EPL-1.0": ("Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "EPL-1.0"), "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL-2.0"),
}
#: The GNU licences: full name, short name and versions, each with the date in its title.
GNU = (
    ("General Public License", "GPL", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    ("Library General Public License", "LGPL", {"2": "June 1991"}),
    ("Lesser General Public License", "LGPL", {"2.1": "February 1999", "3": "29 June 2007"}),
    ("Affero General Public License", "AGPL", {"3": "19 November 2007"}),
)
#: Creative Commons licences: short and full names.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Sentences of a licence's own text or notice, any one of which tells it.
TELLING = {
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");"),
    "ISC": tuple(f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies." for both in ("and", "and/or")),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal",),
    "Apache-2.0": ("Apache License Version 2.0, January 2004",),
    "BSL-1.0": ("Boost Software License - Version 1.0 - August 17th, 2003",),
    "EPL-1.0": ("Eclipse Public License - v 1.0",), "EPL-2.0": ("Eclipse Public License - v 2.0",),
}
ANNOUNCEMENTS = ("Licensed under", "Released under", "Distributed under")


def _further_sentences() -> dict[str, tuple[str, ...]]:
    """By licence, the sentences that tell it alone, from the tables above."""
    names, telling = {k: list(v) for k, v in NAMES.items()}, {k: list(v) for k, v in TELLING.items()}
    for full, short, versions in GNU:
        for version, date in versions.items():
            licence, whole = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {full}"
            numbers = dict.fromkeys((version, licence.split("-")[1]))
            names.setdefault(licence, []).extend([licence, *(f"{name}{mark}{n}" for n in numbers for name in (whole, f"GNU {short}", short) for mark in (" version ", " v", " ")), f"{short}v{version}"])
            free = "you can redistribute it and/or modify it under the terms of"
            issued = f"{free} the {whole} as published by the Free Software Foundation"
            later = "of the License, or (at your option) any later version."
            telling.setdefault(licence, []).extend([f"{whole} Version {version}, {date}", *(s for n in numbers for s in (
                f"{issued}, either version {n} {later}", f"{issued}, version {n} of the License.", f"{issued}, version {n}.",
                f"{free} version {n} of the {whole} as published by the Free Software Foundation."))])
            telling[licence] += [f"SPDX-License-Identifier: {licence}{which}" for which in ("-only", "-or-later")]
    for short, full in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            where = "International" if version == "4.0" else "Unported"
            whole = f"Creative Commons {full} {version}"
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", whole, f"{whole} License", f"{whole} {where} License", f"a {whole} {where} License", f"a {whole} License"]
    for licence in names.keys() | telling.keys():
        known = telling.setdefault(licence, [])
        known += [f"{how} {the}{name}" for name in names.get(licence, ()) for how in ANNOUNCEMENTS for the in ("", "the ")]
        known.append(f"SPDX-License-Identifier: {licence}")
    return {licence: tuple(dict.fromkeys(known)) for licence, known in sorted(telling.items())}


# These sentences are their own names.
_named = set(map(normalised, SENTENCES.values()))
_further = {words: licence for licence, known in _further_sentences().items() for words in map(normalised, known) if words not in _named}
SENTENCES |= {words: words for words in _further}
RULES += tuple((licence, (words,)) for words, licence in _further.items())

#: Lines and sentences end at a line break, at one of these marks before a blank, or at a dash between blanks.
SENTENCE_END = re.compile(r"(?<=[.:;)])\s+|\n|\s[-\u2013\u2014]+\s")
#: What an announcement is about: "This file is", "The code of Name is".
SUBJECT = re.compile(r"(.*?)\b(?:is|are) (?=(?:licen[sc]ed|released|distributed) under )")
#: A subject with one of these words says that something isn't so, or may not be.
DENIALS = frozenset("not no none nothing never neither nor without if unless whether cannot".split())
#: Holders' names in the middle of a known sentence, and what stands there in it.
HOLDERS = re.compile(r"\bneither\W+the\W+names?\W+of\b(?:(?!\bneither\b|\n\s*\n).)+?\bnor\W+the\W+names\W+of\W+\w+\W+contributors\b", re.S)
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"
#: Most licences hold one of these words, so texts without any are done.
HINTS = re.compile(r"licen[sc]e|permission|permitted|copyright|redistribut|free software|warranty|public domain|creative commons|(?:releas|distribut)ed\W+under", re.I)


class SentenceRules:
    """Known sentences and the licences they make up."""

    def __init__(self, sentences: dict[str, str], rules: tuple[tuple[str, tuple[str, ...]], ...]) -> None:
        self.known = {normalised(s): name for name, s in sentences.items()}
        self.sorted = sorted(self.known)
        self.rules = rules
        self.hints = HINTS if all(any(HINTS.search(sentences[n]) for n in names) for _, names in rules) else re.compile("")

    def found(self, text: str) -> list[str]:
        """Names of the known sentences in a text, in order."""
        pieces = [p for piece in SENTENCE_END.split(HOLDERS.sub(ANY_HOLDER, text.lower())) if (p := normalised(piece))]
        names = []
        for i, words in enumerate(pieces):
            best = self.longest(words, pieces, i + 1)
            if not best and (subject := SUBJECT.match(words)) and DENIALS.isdisjoint(subject[1].split()):
                best = self.longest(words[subject.end() :], pieces, i + 1)
            if best:
                names.append(best)
        return names

    def longest(self, words: str, pieces: list[str], after: int) -> str | None:
        """Name of the longest known sentence that ``words`` and the pieces from ``after`` on begin with."""
        best = self.known.get(words)
        # Go on over the next pieces for as long as a known sentence begins like that.
        while after < len(pieces):
            at = bisect_left(self.sorted, words + " ")
            if at == len(self.sorted) or not self.sorted[at].startswith(words + " "):
                break
            words += " " + pieces[after]
            best = self.known.get(words, best)
            after += 1
        return best

    def licences(self, text: str | None) -> list[tuple[str, list[str]]]:
        """Recognised licences in the order of their first sentence, each with its sentences' names."""
        if not text or not self.hints.search(text):
            return []
        found = self.found(text)
        if not found:
            return []
        matched: dict[str, tuple[int, list[str]]] = {}
        for licence, sequence in self.rules:
            at, first = -1, None
            for name in sequence:
                if name not in found[at + 1 :]:
                    break
                at = found.index(name, at + 1)
                first = at if first is None else first
            else:
                if licence not in matched or first < matched[licence][0]:
                    matched[licence] = first, list(sequence)
        # A licence whose sentences are all part of a longer one found is that longer one.
        whole = {k: v for k, v in matched.items() if not any(set(v[1]) < set(other) for _, other in matched.values())}
        return [(licence, names) for licence, (_, names) in sorted(whole.items(), key=lambda m: (m[1][0], m[0]))]


def licences(text: Column, sentences: dict[str, str] = SENTENCES, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> Column:
    """Licences recognised in a whole text: an array of ``licence`` and its ``sentences``' names.

    Empty for null and empty texts and for those that name no licence. A licence
    that occurs repeatedly is listed once.
    """
    scanner = SentenceRules(sentences, rules)

    @F.arrow_udf("array<struct<licence string, sentences array<string>>>")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = [[{"licence": n, "sentences": s} for n, s in scanner.licences(t.as_py())] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("licence", pa.string()), ("sentences", pa.list_(pa.string()))])))

    return of_batch(text)
