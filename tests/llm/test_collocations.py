"""Phrases against a plain count of all word sequences. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from intakeflow.llm.collocations import collocations, counted, permuted

from .texts import ODD, documents, lowered


def plain(texts, langs, least, top):
    found, sizes = Counter(), Counter()
    for text, lang in zip(texts, langs):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            found.update((lang or "und", *words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    often = {k: a for k, a in found.items() if len(k) > 2 and a >= least}
    hidden = {(k[0], *k[i: i + n]) for k, a in often.items() for n in range(2, len(k) - 1) for i in range(1, len(k) - n + 1)
              if 100 * a >= 80 * found[(k[0], *k[i: i + n])]}
    rows = {}
    for k, a in often.items():
        if k not in hidden:
            score, _, le, ri = min((2_000_000 * a // (found[k[:c + 1]] + found[k[:1] + k[c + 1:]]), c, found[k[:c + 1]], found[k[:1] + k[c + 1:]])
                                   for c in range(1, len(k) - 1))
            rows.setdefault(k[0], []).append((-score, -a, " ".join(k[1:]).encode(), le, ri))
    return sorted((lang, i + 1, p.decode(), -a, le, ri, sizes[lang], -s)
                  for lang, held in rows.items() for i, (s, a, p, le, ri) in enumerate(sorted(held)[:top]))


@pytest.mark.parametrize("least,top", [(3, 25), (30, 2000)])
def test_phrases_equal_a_plain_count(spark, least, top):
    rng = random.Random(5)
    words = ["the", "The", "of", "ñu", "É", "x", "in", "a", "b", "\x00", "z z"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "? ", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))) + "new york city hall" * (i % 2) for i in range(160)]
    texts += ODD
    langs = [rng.choice(["en", "es", None, "und", "a\tb"]) for _ in texts]
    got = collocations(documents(spark, texts, langs), least, top=top).collect()
    assert sorted(tuple(r) for r in got) == plain(texts, langs, least, top)


def test_empty_table_and_texts_without_phrases(spark):
    assert collocations(documents(spark, [])).count() == 0
    assert collocations(documents(spark, [None, "", "one two"])).count() == 0


def test_filters_keep_ngrams_that_share_their_first_part():
    grams = np.random.default_rng(1).integers(0, 1 << 63, (3, 50), dtype=np.uint64)
    assert (permuted(permuted(grams)) == grams).all()
    keys = np.array([[7, 7, 7, 7, 1], [2, 1, 2, 1, 0]], np.uint64)
    kept, counts, _ = counted(keys, np.array([1, 2, 3, 4, 5]))
    assert kept.T.tolist() == [[1, 0], [7, 1], [7, 2]] and counts.tolist() == [5, 6, 4]
