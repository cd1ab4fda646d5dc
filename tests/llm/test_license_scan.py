"""License detections against plain searches, and rules that overlap. All texts are made up."""

from __future__ import annotations

import random
import re

from intakeflow.llm.license_scan import BASE_PHRASES, detections, scanned, signatures
from intakeflow.llm.queries import document_licenses

from .texts import ODD, documents, lowered

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def places(text):
    """Number of words, and every (label, first word) of a plain name, found word by word."""
    words = WORD.findall(lowered(text))
    return len(words), sorted((label, i) for phrase, label in BASE_PHRASES.items() for n in [len(phrase.split())]
                              for i in range(len(words) - n + 1) if words[i: i + n] == phrase.split())


def test_plain_names_are_found_wherever_their_words_stand(spark, tmp_path):
    rng = random.Random(8)
    parts = ["GNU", "general", "Public", "license", "cc", "BY", "by", "mit", "apache", "ñ", "é", "2", "MIT license", "CC-BY", "gnu general public license"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ". ", "", "\x00"]) for _ in range(n)) for n in range(80)] + ODD
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, found = places(text)
        r = got[i]
        starts = [at for _, at in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            n, len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for label, _ in found})))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def kept(text):
    return [d[0] for d in detections(text.encode())[1] if not d[5]]


def test_better_detections_suppress_what_lies_inside_them():
    assert len(signatures()) > 200
    assert kept("Licensed under the Apache License, Version 2.0. See the License.") == ["apache-2.0"]
    assert kept("licensed under the GNU General Public License, version 3.") == ["gpl-3.0"]
    assert kept("Licensed under CC BY-NC 4.0.") == ["cc-by-nc-4.0"]
    assert kept("SPDX-License-Identifier: LGPL-2.1-or-later") == ["lgpl-2.1"]
    assert kept("The MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy") == ["mit", "mit"]
    assert kept("an admit licensee, a gplx and an apache helicopter") == []


def test_null_and_repeated_ids_and_clashing_columns(spark):
    rows = [(None, "MIT License", "a"), (None, None, "b"), (1, "cc by", "c"), (1, "cc by", "c")]
    got = scanned(spark.createDataFrame(rows, "doc_id int, text string, found string")).collect()
    assert sorted((r.id or 0, r.n_words, len(r.found)) for r in got) == [(0, 0, 0), (0, 2, 2), (1, 2, 2), (1, 2, 2)]
    assert scanned(documents(spark, [])).count() == 0
