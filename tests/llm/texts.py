"""Small document frames for the tests. All texts are made up."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Null, empty, blank, one word, no letters, odd spaces, a very long word and a very long text.
ODD = [None, "", " \n\t ", "word", "123 !!", "a\u00a0b\x0bc\rd", "x" * 70_000, "long text of words " * 20_000]


def prose(seed: int, words: int, letters: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)]


def documents(spark, texts: list[str | None], langs: list[str | None] | None = None, sources: list[str | None] | None = None):
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
