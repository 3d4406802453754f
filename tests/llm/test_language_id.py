import os
import tracemalloc

import numpy as np
import pyarrow as pa

from roadpulse.llm import jobs
from roadpulse.llm.language_id import (GRAM_BYTES, LanguageFilters, identify_languages, keep_known_languages,
                                       learn_languages, normalised)

SAMPLES = {"en": "the thing that he was thinking of", "fr": "les élèves étaient dans la forêt"}


def documents(spark):
    rows = [(i, text, lang, None) for i, (lang, text) in enumerate(list(SAMPLES.items()) * 3)]
    return spark.createDataFrame(rows + [(8, None, "en", None), (9, "rien", None, None)],
                                 "doc_id long, text string, lang string, lang_pred string")


def test_odd_texts(spark):
    filters = learn_languages(documents(spark))
    texts = ["THE THING", "élèves!!", "", None, "123 --", "好", "the " * 300_000, "the thing", "the thing"]
    asked = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    rows = identify_languages(asked, filters).orderBy("document.doc_id").collect()
    assert [r.language.lang_pred for r in rows] == ["en", "fr", "und", "und", "und", "en", "en", "en", "en"]
    assert all(0 <= r.language.lang_score <= 1 and r.document.language == "kept" for r in rows)
    assert identify_languages(asked.limit(0), filters).count() == 0


def test_nothing_to_learn_from(spark):
    filters = learn_languages(documents(spark).limit(0))
    assert {r.language.lang_pred for r in identify_languages(documents(spark), filters).collect()} == {"und"}


def test_shares_match_plain_sets():
    texts = pa.array(["the thing that", "dans la forêt", "", "a", "the forêt " * 50])
    grams = lambda t: [t[i:i + GRAM_BYTES] for i in range(len(t) - GRAM_BYTES + 1)]
    sets = {lang: set(grams(normalised(pa.array([t]))[0].as_py().encode())) for lang, t in SAMPLES.items()}
    filters = LanguageFilters.build({k: np.array([int.from_bytes(g, "little") for g in v]) for k, v in sets.items()})
    for row, text in zip(filters.shares(normalised(texts)), normalised(texts).to_pylist()):
        own = grams(text.encode())
        for share, lang in zip(row, filters.languages):
            assert abs(share - sum(g in sets[lang] for g in own) / max(len(own), 1)) < 1e-3


def test_accuracy_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.lang for r in jobs.read(spark, folder, "documents").collect()}
    rows = [r for r in jobs.document_languages(spark, folder).collect() if r.held_out]
    assert len(rows) > 200
    assert np.mean([r.lang_pred == labels[r.doc_id] for r in rows]) > 0.98


def test_only_texts_in_unknown_languages_are_dropped(spark, data_dir):
    rows = jobs.read(spark, os.path.join(data_dir, "sf0.01"), "documents").select("doc_id", "text", "lang").collect()
    learned = [tuple(r) for r in rows if r.doc_id % 4]
    # Made-up noise: every fifth letter is another one.
    noisy = lambda t: "".join("q" if i % 5 == 0 and c.isalpha() else c for i, c in enumerate(t))
    others = [r.text for r in rows if r.doc_id % 4 == 0 and r.text]
    clean = [*others, *(t[:40] for t in others), *(noisy(t[:300]) for t in others)]
    foreign = ["Река дважды поворачивает перед старой мельницей и течёт к гавани. " * 5, "河流在老磨坊前转了两个弯然后直奔城镇的港口" * 5]
    asked = [(10**6 + i, t, None) for i, t in enumerate(clean + foreign)]
    kept = keep_known_languages(spark.createDataFrame(learned + asked, "doc_id long, text string, lang string"))
    left = {r.doc_id for r in kept.filter("doc_id >= 1000000").collect()}
    assert [t for i, t, _ in asked if i not in left] == foreign


def test_memory_does_not_grow_with_the_batch():
    filters = LanguageFilters.build({"en": np.arange(100)})
    peaks = []
    for rows in (1000, 20_000):
        texts = pa.array([" the thing that was thought of " * 20] * rows)
        tracemalloc.start()
        assert filters.shares(texts).shape == (rows, 1)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]
