"""Licence scan with ordered signature rules.

Texts are reduced to lower-case words with one space between them, so that a
signature is a plain pattern over words.  Only texts that hold a keyword of
some rule are searched, and only with the rules of those keywords.  Where
detections overlap, one that lies inside another goes, and of two that cross
the rule that comes first stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Everything in ASCII but digits and lower-case letters parts words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever their words follow each other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Licences: label, keyword, pattern of the name in words, and the versions that
# get a label of their own.
LICENSES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("1", "3")),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ("2", "2 1", "3")),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ("1", "2", "3")),
    ("gpl", "gpl", r"(?:gnu )?gpl", ("1", "2", "3")),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ("2", "2 1", "3")),
    ("agpl", "agpl", r"(?:gnu )?agpl", ("1", "3")),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ("1 0", "2 0")),
    ("eupl", "european union", r"european union public licen[cs]e", ("1 1", "1 2")),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd", ("2 0", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa", ("2 0", "3 0", "4 0")),
    ("cc-by-nc", "cc by", r"cc by nc", ("2 0", "3 0", "4 0")),
    ("cc-by-nd", "cc by", r"cc by nd", ("2 0", "3 0", "4 0")),
    ("cc-by-sa", "cc by", r"cc by sa", ("2 0", "3 0", "4 0")),
    ("cc-by", "cc by", r"cc by", ("2 0", "3 0", "4 0")),
    ("cc0", "cc0", r"cc0", ("1 0",)),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
     ("2 0", "3 0", "4 0")),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike", ("2 0", "3 0", "4 0")),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial", ("2 0", "3 0", "4 0")),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?", ("2 0", "3 0", "4 0")),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike", ("2 0", "3 0", "4 0")),
    ("cc-by", "creative commons", r"creative commons attribution(?: international)?(?: licen[cs]e)?",
     ("2 0", "3 0", "4 0")),
    ("mit", "mit", r"(?:mit|expat) licen[cs]e", ()),
    ("isc", "isc", r"isc licen[cs]e", ()),
    ("bsd", "bsd", r"(?:(?:2|3|4|two|three|four) clause )?bsd(?: licen[cs]e)?", ()),
    ("zlib", "zlib", r"zlib licen[cs]e", ()),
    ("boost", "boost", r"boost software licen[cs]e", ("1 0",)),
    ("artistic", "artistic", r"artistic licen[cs]e", ("1 0", "2 0")),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", ("1 1",)),
    ("wtfpl", "wtfpl", r"wtfpl", ("2",)),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ()),
)

# Names that mean other things as well; a mere mention without a version counts
# only in these forms.
MENTIONS = {"apache": r"apache(?: software)? licen[cs]e",
            "bsd": r"(?:(?:2|3|4|two|three|four) clause bsd(?: licen[cs]e)?|bsd licen[cs]e)"}

# Short identifiers after "SPDX-License-Identifier:", where they differ from the
# names above.
SPDX_NAMES = {"agpl": "agpl", "lgpl": "lgpl", "gfdl": "gfdl", "mpl": "mpl", "epl": "epl", "eupl": "eupl", "cddl": "cddl",
              "mit": "mit", "isc": "isc", "bsd": r"(?:0bsd|bsd [1-4] clause)", "zlib": "zlib", "boost": "bsl",
              "artistic": "artistic", "ofl": "ofl"}
SPDX = r"spdx licen[cs]e identifier {}"

# Sentences of the licences' own texts and headers: label, keyword, pattern.
FSF = r"general public license as published by the free software foundation (?:either )?version"
TEXTS = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or "
                              "without fee is hereby granted provided that"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are "
                                      "permitted provided that the following conditions are met"),
    ("apache-2.0", "agreed to in writing", r"unless required by applicable law or agreed to in writing software distributed "
                                           r"under the license is distributed on an as is basis"),
    ("apache-2.0", "terms and conditions", "terms and conditions for use reproduction and distribution"),
    *((f"{label}-{v.replace(' ', '.')}", "general public", rf"(?:gnu )?{kind}{FSF} {v}")
      for label, kind, versions in (("gpl", "", ("1", "2", "3")), ("lgpl", "(?:lesser|library) ", ("2", "2 1", "3")),
                                    ("agpl", "affero ", ("3",))) for v in versions),
    ("gpl-2", "take away your freedom", "the licenses for most software are designed to take away your freedom to share and "
                                        "change it by contrast the gnu general public license is intended"),
    ("gpl-3", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "copyleft", "the gnu affero general public license is a free copyleft license for software and other kinds of "
                           "works"),
    ("lgpl-3", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of "
                               "version 3 of the gnu general public license"),
    ("zlib", "be held liable", "in no event will the authors be held liable for any damages arising from the use of this "
                               "software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("artistic-2.0", "given free software package", "this license establishes the terms under which a given free software "
                                                    "package may be copied"),
    ("artistic-1.0", "intent of this document", "the intent of this document is to state the conditions under which a package "
                                                "may be copied"),
    ("ofl", "collaborative font", "stimulate worldwide development of collaborative font projects"),
    ("cc0-1.0", "jurisdictions throughout", "the laws of most jurisdictions throughout the world automatically confer exclusive "
                                            "copyright and related rights"),
)
TEXT_CONFIDENCE = 0.95

# How a text uses the name, from the surest form to a mere mention, with the
# confidence it earns.
FORMS = (
    (SPDX, 1.0),
    (r"(?:is |are )?(?:dual )?licen[cs]ed under (?:the )?(?:terms of the )?{}", 0.95),
    (r"(?:released|distributed|published|available|provided) under (?:the )?(?:terms of the )?{}", 0.9),
    ("{}", 0.5),
)


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: str
    pattern: str
    confidence: float


def signature_rules() -> tuple[Rule, ...]:
    """All rules in order: each form of use of each licence, with a version
    before without, and then the sentences of the licences' texts."""
    rules = []
    versions_of = {label: versions for label, _, _, versions in LICENSES}
    short = tuple((label, "spdx", name, versions_of[label]) for label, name in SPDX_NAMES.items())
    for form, confidence in FORMS:
        for label, keyword, name, versions in (*(short if form == SPDX else ()), *LICENSES):
            named = [(f"{label}-{v.replace(' ', '.')}", rf"{name}(?: international)?(?: licen[cs]e)?(?: version| ?v)? ?{v}(?: 0)?")
                     for v in sorted(versions, key=len, reverse=True)]
            alone = MENTIONS.get(label, name) if form == "{}" else name
            for full, pattern in (*named, (label, alone)):
                rules.append(Rule(len(rules), full, keyword, rf"(?<![^ ]){form.format(pattern)}(?![^ ])", confidence))
    for label, keyword, pattern in TEXTS:
        rules.append(Rule(len(rules), label, keyword, rf"(?<![^ ]){pattern}(?![^ ])", TEXT_CONFIDENCE))
    return tuple(rules)


@lru_cache(maxsize=1)
def _compiled() -> tuple[tuple[Rule, re.Pattern], ...]:
    return tuple((rule, re.compile(rule.pattern)) for rule in signature_rules())


class Detection(NamedTuple):
    start: int
    end: int
    rule: Rule


def resolve(found: list[Detection]) -> list[Detection]:
    """Drops detections inside others; of two that cross, the later rule's."""
    kept: list[Detection] = []
    for d in sorted(found, key=lambda d: (d.start, -d.end, d.rule.priority)):
        if kept and d.start < kept[-1].end:
            if d.end <= kept[-1].end or d.rule.priority > kept[-1].rule.priority:
                continue
            kept.pop()
        kept.append(d)
    return kept


def detect(words: str) -> list[Detection]:
    """Detections in a text of lower-case words parted by single spaces."""
    present = {keyword: keyword in words for keyword in {rule.keyword for rule, _ in _compiled()}}
    return resolve([Detection(*m.span(), rule) for rule, pattern in _compiled() if present[rule.keyword]
                    for m in pattern.finditer(words)])


def _scan(words: str) -> dict:
    """What the rules and the phrases find in one text."""
    places, names = [], set()
    for phrase, label in PHRASES.items():
        for m in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", words):
            places.append(m.start())
            names.add(label)
    spans, word, at = [], 0, 0
    for d in detect(words):
        word, at = word + words.count(" ", at, d.start), d.start
        spans.append({"label": d.rule.label, "start_word": word, "end_word": word + words.count(" ", d.start, d.end) + 1,
                      "confidence": d.rule.confidence})
    return {"n_base": len(places), "first_word": words.count(" ", 0, min(places)) if places else None,
            "last_word": words.count(" ", 0, max(places)) if places else None,
            "base_labels": ",".join(sorted(names)),
            "labels": ",".join(sorted(names | {s["label"] for s in spans})),
            "score": max([s["confidence"] for s in spans] + [0.5] * bool(places), default=0.0), "detections": spans}


NOTHING = {"n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0,
           "detections": []}

FOUND = pa.struct([("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                   ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                   ("detections", pa.list_(pa.struct([("label", pa.string()), ("start_word", pa.int64()),
                                                      ("end_word", pa.int64()), ("confidence", pa.float64())])))])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences named in each document.

    Returns doc_id, n_words, n_base (places of PHRASES), first_word and
    last_word (their smallest and largest start in words), base_labels, labels
    (those of the signatures too), score (confidence of the surest detection)
    and detections (label, start_word, end_word, confidence).  Labels are
    distinct, sorted and joined by commas.

    A null text is empty: no words, no labels, score 0.  There is one result
    for each row, repeated rows included; columns besides doc_id and text are
    not read.
    """
    keywords = "|".join(sorted({*PHRASES, *(rule.keyword for rule in signature_rules())}))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.ascii_lower(pc.fill_null(batch.column(1), ""))
            words = pc.ascii_trim(pc.replace_substring_regex(text, NOT_WORD, " "), " ")
            n_words = pc.add(pc.count_substring(words, " "), pc.cast(pc.not_equal(words, ""), pa.int32()))
            gate = pc.match_substring_regex(words, keywords).to_pylist()
            found = pa.array([_scan(words[i].as_py()) if hit else NOTHING for i, hit in enumerate(gate)], FOUND)
            yield pa.RecordBatch.from_arrays([batch.column(0), n_words.cast(pa.int64()), *found.flatten()],
                                             ["doc_id", "n_words", *(f.name for f in FOUND)])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, "
              "detections array<struct<label: string, start_word: long, end_word: long, confidence: double>>")
