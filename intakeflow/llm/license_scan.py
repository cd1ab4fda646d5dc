"""Licenses named in texts, found by ordered signature rules.

A text is reduced to its lower-case words with one space between them, and every rule is a
regular expression over those words. A rule runs only where one of its keywords stands in
the text. Of overlapping detections, one that lies inside another of the same or a higher
priority is suppressed: "apache license version 2 0" leaves no separate "apache license".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

# Words are runs of digits, lower-case letters and anything beyond ASCII.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))

# Plain names that are always reported, also inside longer ones.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, names, keywords (any match holds one of them), versions.
FAMILIES = [
    ("apache", "apache(?: software)? licen[sc]e", "apache", "1.0 1.1 2.0"),
    ("apache", "apache", "apache", "1.0 1.1 2.0"),
    ("gpl", "gnu general public licen[sc]e|(?:gnu )?gpl", "general public|gpl", "1.0 2.0 3.0"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public licen[sc]e|(?:gnu )?lgpl", "general public|lgpl", "2.0 2.1 3.0"),
    ("agpl", "(?:gnu )?affero general public licen[sc]e|(?:gnu )?agpl", "affero|agpl", "1.0 3.0"),
    ("gfdl", "(?:gnu )?free documentation licen[sc]e|gfdl", "free documentation|gfdl", "1.1 1.2 1.3"),
    ("mpl", "mozilla public licen[sc]e|mpl", "mozilla|mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse public licen[sc]e|epl", "eclipse|epl", "1.0 2.0"),
    ("cddl", "common development and distribution licen[sc]e|cddl", "common development|cddl", "1.0 1.1"),
    ("cpl", "common public licen[sc]e", "common public", "1.0"),
    ("eupl", "european union public licen[sc]e|eupl", "european union|eupl", "1.0 1.1 1.2"),
    ("osl", "open software licen[sc]e", "open software", "1.0 1.1 2.0 2.1 3.0"),
    ("afl", "academic free licen[sc]e", "academic free", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic licen[sc]e", "artistic", "1.0 2.0"),
    ("ofl", "(?:sil )?open font licen[sc]e", "open font", "1.0 1.1"),
    ("lppl", "latex project public licen[sc]e|lppl", "latex project|lppl", "1.0 1.1 1.2 1.3"),
    ("zpl", "zope public licen[sc]e", "zope", "1.1 2.0 2.1"),
    ("php", "php licen[sc]e", "php", "3.0 3.01"),
    ("ecl", "educational community licen[sc]e", "educational community", "1.0 2.0"),
    ("apsl", "apple public source licen[sc]e", "apple public", "1.0 1.1 1.2 2.0"),
    ("sspl", "server side public licen[sc]e|sspl", "server side|sspl", "1.0"),
    ("busl", "business source licen[sc]e|busl", "business source|busl", "1.1"),
    ("elastic", "elastic licen[sc]e", "elastic", "2.0"),
    ("bsl", "boost software licen[sc]e", "boost software", "1.0"),
    ("upl", "universal permissive licen[sc]e", "universal permissive", "1.0"),
    ("qpl", "q public licen[sc]e", "q public", "1.0"),
    ("cecill", "cecill(?: free software licen[sc]e)?", "cecill", "1.0 2.0 2.1"),
    ("mulanpsl", "mulan permissive software licen[sc]e|mulanpsl", "mulan", "1.0 2.0"),
    ("odbl", "open database licen[sc]e|odbl", "open database|odbl", "1.0"),
    ("psf", "(?:psf|python software foundation) licen[sc]e", "psf|python software", "2.0"),
    ("cc-by", "cc by|creative commons attribution", "cc by|creative commons", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "cc by sa|creative commons attribution share ?alike", "cc by|creative commons", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "cc by nc|creative commons attribution non ?commercial", "cc by|creative commons", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "cc by nd|creative commons attribution no ?deriv(?:ative)?s", "cc by|creative commons", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "cc by nc sa|creative commons attribution non ?commercial share ?alike", "cc by|creative commons",
     "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by|creative commons",
     "1.0 2.0 2.5 3.0 4.0"),
    ("cc0", "cc0|creative commons zero", "cc0|creative commons", "1.0"),
    ("mit", "mit(?: x11)? licen[sc]e|expat licen[sc]e", "mit|expat", ""),
    ("isc", "isc licen[sc]e", "isc", ""),
    ("zlib", "zlib(?: libpng)? licen[sc]e", "zlib", ""),
    ("bsd-2-clause", "(?:simplified|freebsd|2 clause|two clause) bsd licen[sc]e|bsd 2 clause", "bsd", ""),
    ("bsd-3-clause", "(?:new|modified|revised|3 clause|three clause) bsd licen[sc]e|bsd 3 clause", "bsd", ""),
    ("bsd-4-clause", "(?:original|4 clause|four clause) bsd licen[sc]e|bsd 4 clause", "bsd", ""),
    ("bsd", "bsd(?: style)? licen[sc]e", "bsd", ""),
    ("ms-pl", "microsoft public licen[sc]e", "microsoft", ""),
    ("ms-rl", "microsoft reciprocal licen[sc]e", "microsoft", ""),
    ("ncsa", "university of illinois ncsa open source licen[sc]e", "ncsa", ""),
    ("unlicense", "the unlicen[sc]e", "unlicen", ""),
    ("wtfpl", "(?:the )?wtfpl", "wtfpl", ""),
]

# Sentences that stand in the license or its notice itself.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby"),
    ("isc", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee", "permission to use"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general", "free software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors", "as is without"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    ("public-domain", "(?:dedicated to|released into|placed in|in) the public domain", "public domain"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]
GRANT = ("(?:licensed|released|distributed|published|available|provided|covered|governed) (?:under|by) "
         "(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")


@dataclass(frozen=True)
class Rule:
    """A signature over the words of a text. The stronger a rule's `confidence`, the surer its label holds."""

    label: str
    pattern: re.Pattern[bytes]
    keywords: frozenset[bytes]
    priority: int
    confidence: float
    base: bool = False


def _rule(label: str, names: str, keywords: str, priority: int, confidence: float, base: bool = False) -> Rule:
    held = frozenset(k.encode() for k in keywords.split("|"))
    return Rule(label, re.compile(f" (?:{names})(?= )".encode()), held, priority, confidence, base)


def _version(number: str) -> str:
    """A version as words: 2.0 also as 2, v2 or "version 2"."""
    major, minor = number.split(".")
    return f"(?:licen[sc]e )?(?:version |v )?v?{major}{'(?: 0)?' if minor == '0' else f' {minor}'}(?! [0-9] )"


@cache
def signatures() -> list[Rule]:
    """All rules: per family and version a mention, a grant and an identifier, then notices and plain names."""
    rules = []
    for label, names, keywords, versions in FAMILIES:
        for version in [None, *versions.split()]:
            name = f"(?:{names})" + (f" {_version(version)}" if version else "")
            full = f"{label}-{version}" if version else label
            identifier = re.sub("[-.]", " ", full)
            rules += [_rule(full, f"spdx licen[sc]e identifier {identifier}(?: only| or later)?", "spdx", 4, 1.0),
                      _rule(full, GRANT + name, keywords, 3 if version else 2, 0.95 if version else 0.9)]
            if version or names != keywords:  # a product's name alone needs a version or a grant
                rules.append(_rule(full, name, keywords, 2 if version else 1, 0.7 if version else 0.5))
    rules += [_rule(label, sentence, keyword, 3, 0.95) for label, sentence, keyword in NOTICES]
    return rules + [_rule(label, phrase, phrase, 1, 0.5, base=True) for phrase, label in BASE_PHRASES.items()]


@cache
def _keywords() -> list[bytes]:
    return sorted(frozenset().union(*(rule.keywords for rule in signatures())))


def detections(text: bytes) -> tuple[int, list[tuple]]:
    """Number of words, and (label, first word, last word, confidence, base, suppressed) of each detection in order."""
    words = text.translate(WORD_BYTES).split()
    joined = b" %b " % b" ".join(words)
    present = {k for k in _keywords() if k in joined}
    found = []
    if present:
        for order, rule in enumerate(signatures()):
            if not rule.keywords.isdisjoint(present):
                found += [(m.start(), -m.end(), -rule.priority, order) for m in rule.pattern.finditer(joined)]
    found.sort()
    reach = [0] * 5  # furthest end so far of a detection with at least this priority
    out, at, word = [], 0, 0
    for start, end, priority, order in found:
        rule = signatures()[order]
        word, at = word + joined.count(b" ", at, start), start
        inside = reach[-priority] >= -end
        for p in range(1, 1 - priority):
            reach[p] = max(reach[p], -end)
        out.append((rule.label, word, word + joined.count(b" ", start, -end) - 1, rule.confidence, rule.base, inside))
    return len(words), out


def scanned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's words and license detections, as (id, n_words, found).

    `found` is an array in text order of structs: label, first_word and last_word (from 0),
    confidence, base (a plain name) and suppressed (inside a better detection). One row per
    input row, also for null or repeated ids; null and empty texts have no words and no
    detections, an empty table gives no rows, and other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    item = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                      ("confidence", pa.float64()), ("base", pa.bool_()), ("suppressed", pa.bool_())])
    names = [item.field(i).name for i in range(item.num_fields)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [detections(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([[dict(zip(names, d)) for d in found] for _, found in rows], pa.list_(item))], ["id", "n_words", "found"])

    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInArrow(
        scan, f"id {kind}, n_words long, found array<struct<label:string,first_word:long,last_word:long,"
              "confidence:double,base:boolean,suppressed:boolean>>")
