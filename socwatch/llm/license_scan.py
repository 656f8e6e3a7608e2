"""License scans: ordered signature rules over the words of a document.

A text is reduced to its words, in lower case and with single spaces between,
so punctuation and line breaks do not matter.  Each rule is a pattern over
those words.  It has one or two keywords, and only rules whose keywords stand in
the text are tried.  Rules come in order of priority, and a match inside one of an
earlier rule is dropped: "MIT license" inside a whole permission notice says
nothing new.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from socwatch.llm.texts import map_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that always count, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Sentences of well-known license texts and notices: label, keyword, pattern.
NOTICES = [
    ("mit-0", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software(?: \S+){1,80} furnished to do so the software is provided"),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of (?:\S+ ){1,12}may be used to endorse or promote products"),
    ("apache-2.0", "apache", r"you may not use this file except in compliance with the license(?: \S+){0,30} apache"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "public", r"do what the fuck you want to public license"),
    ("zlib", "warranty", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("boost-1.0", "boost", r"boost software license version 1 0"),
    ("cc0", "waived", r"(?:has|have) waived all copyright and related or neighboring rights"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("public-domain", "domain", r"this (?:work|file|text|document) is in the public domain"),
    ("reserved", "reserved", r"copyright (?:c )?(?:\S+ ){1,12}all rights reserved"),
    ("reserved", "reproduced", r"no part of this (?:\S+ ){1,6}may be reproduced"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|use|reproduction|distribution) (?:\S+ ){0,12}(?:is )?(?:strictly )?prohibited"),
]

#: Names of licenses: label, keyword, and how running text names them.
TITLES = [
    ("apache-1.1", "apache", r"apache (?:software )?license (?:v(?:ersion )?)?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?license (?:v(?:ersion )?2(?: 0)?|2 0)"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("mit", "mit", r"mit (?:x11 )?license"),
    ("mit", "expat", r"expat license"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("bsd-2-clause", "bsd", r"(?:2 clause bsd|bsd 2 clause|simplified bsd|freebsd) license"),
    ("bsd-3-clause", "bsd", r"(?:3 clause bsd|bsd 3 clause|new bsd|modified bsd|revised bsd) license"),
    ("bsd-4-clause", "bsd", r"(?:4 clause bsd|bsd 4 clause|original bsd) license"),
    ("bsd-2-clause", "clause", r"(?:2 clause bsd|bsd 2 clause)"),
    ("bsd-3-clause", "clause", r"(?:3 clause bsd|bsd 3 clause)"),
    ("bsd", "bsd", r"bsd (?:style )?license"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license (?:v(?:ersion )?3(?: 0)?|3 0)"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license (?:v(?:ersion )?)?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license (?:v(?:ersion )?3(?: 0)?|3 0)"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public license (?:v(?:ersion )?2(?: 0)?|2 0)"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("gpl-1.0", "general", r"(?:gnu )?general public license (?:v(?:ersion )?1(?: 0)?|1 0)"),
    ("gpl-2.0", "general", r"(?:gnu )?general public license (?:v(?:ersion )?2(?: 0)?|2 0)"),
    ("gpl-3.0", "general", r"(?:gnu )?general public license (?:v(?:ersion )?3(?: 0)?|3 0)"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:v(?:ersion )?)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license (?:v(?:ersion )?2(?: 0)?|2 0)"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-1.0", "eclipse", r"eclipse public license (?:v(?:ersion )?1(?: 0)?|1 0)"),
    ("epl-2.0", "eclipse", r"eclipse public license (?:v(?:ersion )?2(?: 0)?|2 0)"),
    ("epl", "eclipse", r"eclipse public license"),
    ("cddl-1.0", "cddl", r"common development and distribution license(?: cddl)? (?:v(?:ersion )?1(?: 0)?|1 0)"),
    ("cddl", "cddl", r"cddl license"),
    ("cpl-1.0", "common", r"common public license (?:v(?:ersion )?1(?: 0)?|1 0)"),
    ("eupl-1.2", "european", r"european union public licen[cs]e (?:v(?:ersion )?)?1 2"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("artistic-2.0", "artistic", r"artistic license v?(?:ersion )?2(?: 0)?"),
    ("artistic", "artistic", r"artistic license"),
    ("boost-1.0", "boost", r"boost software license"),
    ("python-2.0", "python", r"python (?:software foundation )?license (?:v(?:ersion )?2(?: 0)?|2 0)"),
    ("psf", "psf", r"psf license"),
    ("openssl", "openssl", r"openssl license"),
    ("ofl-1.1", "sil", r"sil open font license"),
    ("odbl", "odbl", r"odbl license"),
    ("odbl", "database", r"open database license"),
    ("odc-by", "attribution", r"open data commons attribution license"),
    ("pddl", "domain", r"public domain dedication and license"),
    ("ogl", "government", r"open government licence"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("vim", "vim", r"vim license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
]

#: Families known by an abbreviation: label, abbreviation, versions in use.
ABBREVIATED = [
    ("agpl", "agpl", "1.0 3.0"), ("lgpl", "lgpl", "2.0 2.1 3.0"), ("gpl", "gpl", "1.0 2.0 3.0"), ("gfdl", "gfdl", "1.1 1.2 1.3"), ("gfdl", "fdl", "1.1 1.2 1.3"),
    ("mpl", "mpl", "1.0 1.1 2.0"), ("epl", "epl", "1.0 2.0"), ("cddl", "cddl", "1.0 1.1"), ("cpl", "cpl", "1.0"), ("eupl", "eupl", "1.0 1.1 1.2"),
    ("apache", "apache", "1.0 1.1 2.0"), ("apache", "asl", "1.1 2.0"), ("apache", "al2", ""), ("ofl", "ofl", "1.0 1.1"), ("odbl", "odbl", "1.0"), ("bsl", "bsl", "1.0 1.1"),
    ("osl", "osl", "1.0 2.0 2.1 3.0"), ("afl", "afl", "1.1 1.2 2.0 2.1 3.0"), ("cecill", "cecill", "1.0 1.1 2.0 2.1"), ("lppl", "lppl", "1.0 1.1 1.2 1.3"),
    ("sspl", "sspl", "1.0"), ("ms-pl", "mspl", ""), ("ms-rl", "msrl", ""), ("artistic", "artistic", "1.0 2.0"), ("wtfpl", "wtfpl", "2.0"),
    ("upl", "upl", "1.0"), ("ecl", "ecl", "1.0 2.0"), ("qpl", "qpl", "1.0"), ("ipl", "ipl", "1.0"), ("zpl", "zpl", "1.1 2.0 2.1"), ("pddl", "pddl", "1.0"), ("ncsa", "ncsa", ""),
]
#: Abbreviations that mean a license wherever they stand; others are names or words of their own and need a whole version, a grant or "license" beside them.
PLAIN = frozenset("agpl lgpl gpl gfdl eupl odbl cddl cecill sspl mspl msrl wtfpl pddl".split())
#: Names that are only a license's after a grant, such as "licensed under MIT": label, keyword, pattern.
GRANTED = [
    ("mit-0", "mit", r"mit 0"), ("mit", "mit", r"mit(?: x11)?"), ("mit", "x11", r"x11"), ("mit", "expat", r"expat"), ("isc", "isc", r"isc"), ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("0bsd", "0bsd", r"0bsd"), ("bsd-2-clause", "bsd", r"(?:2 clause|two clause|simplified) bsd|bsd (?:2|two)(?: clause)?"), ("bsd-2-clause", "bsd2", r"bsd2"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|three clause|new|modified|revised) bsd|bsd (?:3|three)(?: clause)?"), ("bsd-3-clause", "bsd3", r"bsd3"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|four clause|original) bsd|bsd (?:4|four)(?: clause)?"), ("bsd", "bsd", r"bsd"),
    ("boost-1.0", "boost", r"boost(?: 1 0)?"), ("psf", "psf", r"psf"), ("postgresql", "postgresql", r"postgresql"), ("openssl", "openssl", r"openssl"),
    ("vim", "vim", r"vim"), ("unlicense", "unlicense", r"unlicense"), ("public-domain", "domain", r"public domain"),
]
GRANT = (
    r"(?:(?:dual |re|sub)?licen[cs]ed|released|distributed|available|published|provided|covered|redistributed|offered|shared) under "
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:gnu )?"
)

#: Parts that can follow "creative commons attribution" or "cc by".
CREATIVE_COMMONS = {
    "-nc-sa": ("noncommercial share ?alike", "nc sa"), "-nc-nd": ("noncommercial no ?deriv(?:ative)?s?", "nc nd"),
    "-nc": ("noncommercial", "nc"), "-nd": ("no ?deriv(?:ative)?s?", "nd"), "-sa": ("share ?alike", "sa"), "": ("", ""),
}
VERSIONS = ("4 0", "3 0", "2 5", "2 0", "1 0", "")


class Rule(NamedTuple):
    label: str
    keywords: frozenset[str]
    pattern: str
    weight: float


def _rule(label: str, keyword: str, pattern: str, weight: float) -> Rule:
    return Rule(label, frozenset(keyword.split()), f"(?<![^ ])(?:{pattern})(?![^ ])", weight)


@cache
def _compiled(pattern: str) -> re.Pattern:
    """Most rules are never tried, so a pattern is compiled when its keywords first stand in a text."""
    return re.compile(pattern)


def _joined(*parts: str) -> str:
    return " ".join(filter(None, parts))


def _abbreviations() -> list[tuple[str, str, str, bool]]:
    """Label, keyword and pattern of each family and version, and whether that needs no other word beside it.

    The version is a word of its own ("gpl v2", "mpl 2 0") or joined ("gplv3",
    "gpl3"), which makes another keyword.
    """
    made = []
    for family, short, versions in ABBREVIATED:
        for version in sorted(versions.split(), reverse=True):
            major, minor = version.split(".")
            label, rest = f"{family}-{version}", f"(?: {minor})?" if minor == "0" else f" {minor}"
            later = "(?: or (?:later|newer|any later version)| only| plus)?"
            made.append((label, short, rf"{short} (?:v(?:ersion )?)?{major} {minor}{later}", True))
            made.append((label, short, rf"{short} (?:v(?:ersion )?)?{major}{rest}{later}", short in PLAIN))
            made.append((label, f"{short}v{major}", f"{short}v{major}{rest}{later}", True))
            made.append((label, f"{short}{major}", f"{short}{major}{rest}{later}", short in PLAIN))
        made.append((family, short, short, short in PLAIN))
    return made


def signature_rules() -> list[Rule]:
    """All rules in order: notices, tags and grants by name, then bare names, longer ones first."""
    rules = [_rule(label, keyword, pattern, 0.95) for label, keyword, pattern in NOTICES]
    abbreviated = _abbreviations()
    by_short = [(label, keyword, pattern) for label, keyword, pattern, _ in abbreviated] + GRANTED
    labels = dict.fromkeys(label for label, *_ in TITLES + NOTICES + by_short)
    tags = [_rule(label, "spdx", f"spdx license identifier {_joined(*WORD.findall(label))}", 0.99) for label in labels]
    grants = [_rule(label, keyword, rf"(?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?{title}", 0.9) for label, keyword, title in TITLES]
    commons = []
    for part, (long, short) in CREATIVE_COMMONS.items():
        for version in VERSIONS:
            label = f"cc-by{part}" + ("-" + version.replace(" ", ".") if version else "")
            commons += [
                _rule(label, "creative", _joined("creative commons attribution", long, "(?:international |unported )?", version).replace(" )? ", " )?"), 0.9),
                _rule(label, "cc", _joined("cc by", short, version), 0.8),
            ]
    names = [_rule(label, keyword, title, 0.7) for label, keyword, title in TITLES]
    grants += [_rule(label, f"{keyword} under", rf"{GRANT}(?:{pattern})(?: licen[cs]e)?", 0.9) for label, keyword, pattern in by_short]
    headed = [
        _rule(label, f"{keyword} {word}", rf"(?:{pattern}) {word}|{word} (?:is )?(?:the )?(?:{pattern})", 0.8)
        for label, keyword, pattern in by_short
        for word in ("license", "licence", "licensed")
    ]
    alone = [_rule(label, keyword, pattern, 0.6) for label, keyword, pattern, plain in abbreviated if plain]
    return rules + tags + grants + commons + names + headed + alone


class Taken:
    """Intervals of which none lies in another, so their starts and their ends have one order."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Add an interval unless it lies in one that was added before."""
        at = bisect_right(self.starts, start)
        if at and self.ends[at - 1] >= end:
            return False
        first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[first:last], self.ends[first:last] = [start], [end]
        return True


class Scanner:
    """The rules, and the words that call for them."""

    def __init__(self) -> None:
        self.rules = signature_rules()
        self.phrases = [(phrase.split()[-1] if phrase != "cc by" else "cc", re.compile(f"(?<![^ ]){phrase}(?![^ ])"), phrase, label) for phrase, label in PHRASES.items()]
        self.keywords = frozenset().union(*(r.keywords for r in self.rules), (p[0] for p in self.phrases))

    def scan(self, text: str) -> tuple:
        """n_words, n_base, first_word, last_word, base_labels, labels, score of one text."""
        words = WORD.findall(text.lower())
        present = self.keywords.intersection(words)
        if not present:
            return len(words), 0, None, None, "", "", 0.0
        joined = " ".join(words)
        found = [(m.start(), label) for keyword, pattern, _, label in self.phrases if keyword in present for m in pattern.finditer(joined)]
        taken = Taken()
        labels, doubt = {label for _, label in found}, 0.5 if found else 1.0
        for rule in self.rules:
            if rule.keywords <= present:
                for m in _compiled(rule.pattern).finditer(joined):
                    if taken.add(*m.span()):
                        labels.add(rule.label)
                        doubt *= 1 - rule.weight
        places = [joined.count(" ", 0, start) for start, _ in (min(found), max(found))] if found else [None, None]
        return len(words), len(found), *places, ",".join(sorted({label for _, label in found})), ",".join(sorted(labels)), 1 - doubt


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: its words, the places of PHRASES, and the labels of all rules.

    ``labels`` holds the phrases' labels too.  ``score`` (0 to 1) says how sure
    it is that the text states a license; it is 0 where nothing was found, as in a
    null or empty text.
    """
    scanner = Scanner()
    made = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_columns(documents, ["text"], made, lambda texts: list(map(list, zip(*map(scanner.scan, texts), strict=True))), keep=["doc_id"])
