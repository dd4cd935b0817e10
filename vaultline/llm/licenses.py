"""License scan: ordered signature rules over the words of a text.

A text is cut into lower-case words, and every rule is a regular expression
over the words joined by single spaces.  A rule runs only where one of its
keywords occurs, which one pass of a keyword automaton finds out.  Where detections
overlap, one that lies within another of the same or a higher priority is
dropped.  Three plain phrases (``BASE_PHRASES``) are always reported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a text whose letters A-Z are lower-cased, as UTF-8 bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label: keywords (one of them is in every name), name as a pattern over words, versions (empty: none is named).
LICENSES = {
    "mit": (" mit | expat ", "(?:expat|mit)", ""), "apache": ("apache", "apache", "1 1.1 2"), "isc": ("isc", "isc", ""),
    "bsd-2-clause": ("bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)", ""),
    "bsd-3-clause": ("bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)", ""),
    "bsd-4-clause": ("bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)", ""), "0bsd": ("bsd", "(?:0bsd|zero clause bsd)", ""),
    "gpl": ("general public| gpl ", "(?:gnu general public|gnu gpl|gpl)", "1 2 3"), "lgpl": ("general public| lgpl ", "(?:gnu (?:lesser|library) general public|gnu lgpl|lgpl)", "2 2.1 3"),
    "agpl": ("affero| agpl ", "(?:gnu affero general public|affero general public|gnu agpl|agpl)", "1 3"),
    "gfdl": ("documentation", "(?:gnu )?free documentation", "1.1 1.2 1.3"), "mpl": ("mozilla| mpl ", "(?:mozilla public|mpl)", "1 1.1 2"),
    "epl": ("eclipse| epl ", "(?:eclipse public|epl)", "1 2"), "cpl": ("common public", "common public", "1"), "eupl": ("european union| eupl ", "(?:european union public|eupl)", "1.1 1.2"),
    "cddl": ("common development| cddl ", "(?:common development and distribution|cddl)", "1 1.1"), "artistic": ("artistic", "(?:perl )?artistic", "1 2"),
    "zlib": ("zlib", "(?:zlib libpng|zlib)", ""), "boost": ("boost", "boost software", "1"), "unlicense": ("unlicense", "unlicense", ""),
    "wtfpl": ("wtfpl", "wtfpl", "2"), "postgresql": ("postgresql", "postgresql", ""), "python": ("python", "python software foundation", "2"),
    "php": ("php", "php", "3 3.01"), "ruby": ("ruby", "ruby", ""), "ofl": ("sil open| ofl ", "(?:sil open font|ofl)", "1 1.1"), "afl": ("academic", "academic free", "2.1 3"),
    "osl": ("open software", "open software", "1 2 2.1 3"), "ms-pl": ("microsoft", "microsoft public", ""), "ms-rl": ("microsoft", "microsoft reciprocal", ""),
    "upl": ("universal", "universal permissive", "1"), "ncsa": ("ncsa", "(?:university of illinois )?ncsa(?: open source)?", ""), "vim": ("vim", "vim", ""),
    "openssl": ("openssl", "openssl", ""), "x11": ("x11", "x11", ""), "curl": ("curl", "curl", ""), "icu": ("icu", "icu", ""), "ecl": ("educational", "educational community", "1 2"),
    "cecill": ("cecill", "cecill(?: [bc])?", "1 2 2.1"), "odbl": ("database", "open(?: data commons open)? database", "1"), "bsl": ("business", "business source", "1 1.1"),
    "sspl": ("server side| sspl ", "(?:server side public|sspl)", "1"), "elastic": ("elastic", "elastic", "1 2"), "json": ("json", "json", ""), "lppl": ("latex", "latex project public", "1 1.2 1.3"),
    "qpl": ("q public", "q public", "1"), "ibm-pl": ("ibm", "ibm public", "1"), "apsl": ("apple", "apple public source", "1 2"), "w3c": ("w3c", "w3c(?: software)?", ""), "zpl": ("zope", "zope public", "2 2.1"),
}
#: Names that also mean a program, a format or an organisation; they mean a license only beside that word.
AMBIGUOUS = {
    "apache", "isc", "zlib", "postgresql", "python", "python-2", "php", "php-3", "php-3.01", "ruby", "ncsa", "vim", "openssl", "x11", "curl", "icu", "elastic", "elastic-1", "elastic-2", "json", "w3c",
}
#: Creative Commons terms, short and in full.
COMMONS = {
    "by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s", "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike", "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
OF_TERMS = "(?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
GRANTED = "(?:released|distributed|available|provided|published|covered|used) (?:only )?"
#: How a text names a license, from the surest form to the weakest: place in this order, confidence, pattern; {0} is the name, {1} the version.
FORMS = (
    (0, 1.0, "spdx license identifier {0}{1}(?: only| or later)?"),
    (1, 0.9, "licensed (?:only )?(?:under|by|subject to) " + OF_TERMS + "{0}(?: licen[cs]e)?{1}(?: licen[cs]e)?"),
    (1, 0.9, GRANTED + "(?:under|by|subject to) " + OF_TERMS + "{0}(?: licen[cs]e{1}|{1} licen[cs]e)"),
    (2, 0.8, "{0} licen[cs]e{1}"),
    (3, 0.6, "{0}{1} licen[cs]ed?"),
)
#: A grant that names a license without the word license; ambiguous names need that word soon after.
BARE_GRANT = GRANTED + "(?:under|subject to) " + OF_TERMS + "{0}{1}"
SOON = "(?=(?: [^ ]+){0,12}? licen[cs])"

#: Any words in between, but not past the start of another license of the same kind.
BSD_START = "redistribution and use in source and binary forms"
BSD_REST = f"(?:(?! {BSD_START} ) [^ ]+)*?"
MIT_START = "permission is hereby granted free of charge to any person obtaining a copy"
MIT_REST = f"(?:(?! {MIT_START} ) [^ ]+)*?"
ISC_START = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
NO_ENDORSEMENT = "(?:neither the names? of|may not be used to endorse or promote)"
#: Licenses by their own clauses and notices: label, priority, keyword, pattern.  A variant with a further clause goes before those without it.
#: Where two clauses follow, the first place of the first one is enough, so the search never goes back (``(?>``).
CLAUSES = (
    ("bsd-4-clause", 0, BSD_START, f"{BSD_START}{BSD_REST} all advertising materials mentioning features or use of this software(?:{BSD_REST} {NO_ENDORSEMENT})?"),
    ("bsd-3-clause-clear", 0, BSD_START, f"{BSD_START}(?>{BSD_REST} {NO_ENDORSEMENT}){BSD_REST} no express or implied licenses to any party s patent rights"),
    ("bsd-3-clause", 1, BSD_START, f"{BSD_START}{BSD_REST} {NO_ENDORSEMENT}"),
    ("bsd-2-clause", 2, BSD_START, f"{BSD_START}{BSD_REST} redistributions in binary form must reproduce"),
    ("bsd-1-clause", 3, BSD_START, f"{BSD_START}{BSD_REST} redistributions of source code must retain"),
    ("bsd", 4, BSD_START, BSD_START),
    ("json", 0, MIT_START, f"{MIT_START}{MIT_REST} shall be used for good not evil"),
    ("ncsa", 0, MIT_START, f"{MIT_START}(?>{MIT_REST} to deal with the software without restriction){MIT_REST} neither the names? of"),
    ("x11", 0, MIT_START, f"{MIT_START}{MIT_REST} except as contained in this notice the names? of"),
    ("mit", 1, MIT_START, f"{MIT_START}{MIT_REST} (?:the above|this) copyright notice and this permission notice"),
    ("mit-0", 2, MIT_START, f"{MIT_START}{MIT_REST} to permit persons to whom the software is furnished to do so(?! subject to)"),
    ("mit", 3, MIT_START, MIT_START),
    ("isc", 0, "permission to use copy modify", f"{ISC_START} provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", 1, "permission to use copy modify", f"{ISC_START}(?! provided)"),
    ("postgresql", 0, "permission to use copy modify", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", 1, "permission to use copy modify", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and without fee| without fee)? is hereby granted"),
    ("boost-1", 0, "any person or organization obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("zlib", 0, "altered source versions", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", 0, "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", 0, "do what the fuck", "you just do what the fuck you want to"),
    ("beerware", 0, "buy me a beer", "if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("fsf-all-permissive", 0, "copying and distribution", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("apache-2", 0, "you may not use this file except", "you may not use this file except in compliance with the license you may obtain a copy of the license at (?:https? )?www apache org licenses license 2 0"),
    ("mpl-2", 0, "this source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    *((f"{label}-{version}", 0, "it under the terms of the gnu", f"you can redistribute it and or modify it under the terms of the gnu {name} general public license as published by the free software foundation (?:either )?version {version.replace('.', ' ')}(?: 0)?".replace("  ", " "))
      for label, name, versions in (("gpl", "", "1 2 3"), ("lgpl", "(?:lesser|library)", "2 2.1 3"), ("agpl", "affero", "3")) for version in versions.split()),
    ("cc0-1", 0, "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("ofl-1.1", 0, "font software", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
)


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int  # 0 is the highest
    confidence: float
    keywords: tuple[str, ...]
    pattern: re.Pattern
    says_license: bool = False  # every match holds "licen"


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules: each license in each version and form, named versions before unnamed ones, and the licenses' own clauses."""
    names = []
    for label, (keyword, name, versions) in LICENSES.items():
        for version in versions.split():
            names.append((f"{label}-{version}", keyword, name, f" (?:only )?(?:version |v ?)?{version.replace('.', ' ')}(?: 0)?"))
        names.append((label, keyword, name, ""))
    names += [(f"cc-{short}", "cc by|creative commons", f"(?:cc {short.replace('-', ' ')}|creative commons {full})", "(?: (?:international|unported|[1-4] 0))*") for short, full in COMMONS.items()]
    made = []
    for label, keyword, name, version in names:
        for place, confidence, form in (*FORMS, (1, 0.9, BARE_GRANT)):
            pattern = form.format(name, version) + (SOON if form == BARE_GRANT and label in AMBIGUOUS else "")
            says_license = form != BARE_GRANT or label in AMBIGUOUS
            made.append(Rule(label, 2 * place + (not version), confidence, tuple(keyword.split("|")), re.compile(f"(?<= ){pattern}(?= )".encode()), says_license))
    made += [Rule(label, priority, 1.0, (keyword,), re.compile(f"(?<= ){pattern}(?= )".encode())) for label, priority, keyword, pattern in CLAUSES]
    return tuple(made)


@lru_cache(maxsize=1)
def keywords() -> ahocorasick.Automaton:
    """Finds the keywords of all rules."""
    automaton = ahocorasick.Automaton()
    for word in {k for r in rules() for k in r.keywords}:
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> dict:
    """Words and license detections of one text; places count words from 0."""
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())
    joined = b" " + b" ".join(words) + b" "
    base, found = [], []
    for phrase, label in BASE_PHRASES.items():
        bare, at = f" {phrase} ".encode(), -1
        while (at := joined.find(bare, at + 1)) >= 0:
            base.append((at + 1, at + len(bare) - 1, label))
    if present := {word for _, word in keywords().iter(joined.decode("latin-1"))}:
        says_license = b"licen" in joined
        for rule in rules():
            if (says_license or not rule.says_license) and not present.isdisjoint(rule.keywords):
                found += [(rule.priority, m.start(), m.end(), rule) for m in rule.pattern.finditer(joined)]
    kept, reach = [], [0] * (1 + max((priority for priority, *_ in found), default=0))  # reach: furthest end so far for each priority
    for priority, start, end, rule in sorted(found, key=lambda d: (d[1], -d[2], d[0], d[3].label)):
        if max(reach[:priority + 1]) < end:
            kept.append(rule)
            reach[priority] = end
    first, last = (joined.count(b" ", 0, pick(base)[0]) - 1 for pick in (min, max)) if base else (None, None)
    base_labels = {label for _, _, label in base}
    return {
        "n_words": len(words), "n_base": len(base), "first_word": first, "last_word": last,
        "base_labels": ",".join(sorted(base_labels)), "labels": ",".join(sorted(base_labels | {rule.label for rule in kept})),
        "score": 1.0 if base else max((rule.confidence for rule in kept), default=0.0),
    }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every text of ``docs`` (``doc_id, text``), one row per input row.

    ``n_base``, ``first_word`` and ``last_word`` tell of the places of base
    phrases; ``labels`` has theirs and those of the rules; ``score`` is the
    confidence of the surest detection.  Null and empty texts have no words and
    no labels.
    """
    found = F.udf(scan, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double", useArrow=False)
    return docs.select("doc_id", found("text").alias("r")).select("doc_id", "r.*")
