import re

from roadpulse.llm.licenses import Detection, PHRASES, Rule, detect, resolve, scan_licenses, signature_rules

TEXTS = [
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0. The Apache License, Version 2.0; apache--LICENSE!",
    "Released under the MIT License.", "submit license", "mit licenses, é mit license", "cc by cc by cc by",
    "nothing here at all", "", None, "\x00 .,", "filler " * 100_000 + "mit license",
    "SPDX-License-Identifier: GPL-3.0", "mit\nlicense\tapache license",
]


def expected(text):
    """Word places found by comparing each run of words with each phrase."""
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_match_a_plain_search(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in scan_licenses(documents).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert rows[1].labels == "apache,apache-2.0,cc-by,cc-by-nc-4.0"
    assert rows[11].labels == "gpl-3" and rows[11].score == 1.0
    assert scan_licenses(documents.limit(0)).count() == 0


def test_overlapping_detections():
    first, second = (Rule(p, str(p), "", "", 1.0) for p in (0, 1))
    assert resolve([Detection(0, 9, second), Detection(2, 5, first)]) == [Detection(0, 9, second)]
    assert resolve([Detection(0, 5, second), Detection(3, 9, first)]) == [Detection(3, 9, first)]
    assert resolve([Detection(0, 5, first), Detection(3, 9, second)]) == [Detection(0, 5, first)]
    assert resolve([Detection(0, 5, second), Detection(0, 5, first)]) == [Detection(0, 5, first)]


def test_short_identifiers_and_licence_texts():
    found = lambda words: [d.rule.label for d in detect(words)]
    for name, label in (("mit", "mit"), ("lgpl 2 1 or later", "lgpl-2.1"), ("agpl 3 0", "agpl-3"), ("mpl 2 0", "mpl-2.0"),
                        ("bsd 3 clause", "bsd"), ("apache 2 0", "apache-2.0"), ("gpl 2 0 only", "gpl-2")):
        assert found(f"spdx license identifier {name}") == [label]
    assert found("permission is hereby granted free of charge to any person obtaining a copy of this software") == ["mit"]
    assert found("redistribution and use in source and binary forms with or without modification are permitted provided "
                 "that the following conditions are met") == ["bsd"]
    assert found("under the terms of the gnu lesser general public license as published by the free software foundation "
                 "either version 2 1 of the license") == ["lgpl-2.1"]


def test_every_rule_can_fire():
    assert len(signature_rules()) > 200
    assert [d.rule.label for d in detect("released under the gnu affero general public license v3")] == ["agpl-3"]


def test_names_that_mean_other_things():
    found = lambda words: [d.rule.label for d in detect(words)]
    for words in ("the apache helicopter", "a bsd system", "the apache people", "attribution share alike", "submit licenses"):
        assert found(words) == []
    for words, label in (("licensed under apache", "apache"), ("a 3 clause bsd text", "bsd"), ("the bsd license", "bsd"),
                         ("gplv3", "gpl-3"), ("gnu gpl v2 or later", "gpl-2"), ("lgplv2 1", "lgpl-2.1"), ("agplv3", "agpl-3"),
                         ("creative commons attribution sharealike 4 0 international", "cc-by-sa-4.0"),
                         ("creative commons attribution non commercial no derivatives 3 0", "cc-by-nc-nd-3.0"),
                         ("creative commons attribution noncommercial license", "cc-by-nc"),
                         ("creative commons attribution 4 0 international", "cc-by-4.0")):
        assert found(words) == [label], words
