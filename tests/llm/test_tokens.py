"""Tokens against the libraries that define them."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from intakeflow.llm.bpe_stream import ByteBpe, decoded, encoded, read_vocabulary, round_trips
from intakeflow.llm.token_counts import token_counts
from intakeflow.session import new_run_dir

from .texts import ODD, documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "the", " ", "  ", "\n", "\t", "é", "日本", "!", "<|endoftext|>", "'s", "12", "\x85", "\u3000", "\x1c", "_", "\u0301",
         "😀", "²", "x" * 700, "ab" * 900, "-" * 600, "\r\n", "I'LL"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_stream_encodes_like_the_library(library):
    bpe, rng = ByteBpe(read_vocabulary(VOCABULARY), remembered=50), random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(400)]
    texts.append("".join(rng.choices("etaoinshr", k=20_000)))
    for text in texts:
        ids = [i for group in bpe.encode(text) for i in group]
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(bpe.decode([i] for i in ids)) == text
    cut = library.encode("日本", add_special_tokens=False).ids[:-1]
    assert "".join(bpe.decode([cut])) == library.decode(cut, skip_special_tokens=False)


def test_tables_of_tokens(spark, library):
    docs = documents(spark, [*ODD, "Some text.", "Some text."])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    tokens = encoded(docs, VOCABULARY)
    assert {r.doc_id: r.ids for r in tokens.collect()} == ids
    assert {r.doc_id: r.text for r in decoded(tokens, VOCABULARY).collect()} == texts
    for r in round_trips(docs, VOCABULARY).collect():
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() and r.n_tokens == len(ids[r.doc_id])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_come_from_the_cache(spark, name):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], name), new_run_dir(spark, "cache")
    texts = [*ODD[:6], "Some text.", "Some text.", "a <|endoftext|> b"]
    got = {r.doc_id: r for r in token_counts(documents(spark, texts), path, cache).collect()}
    if name.endswith(".json"):
        count = lambda t: len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        count = lambda t: len(SentencePieceProcessor(model_file=path).encode(t))
    assert {i: (r.n_bytes, r.n_tokens) for i, r in got.items()} == {i: (len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)}
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in texts})
    token_counts(documents(spark, [*texts, "One more."]), path, cache).count()
    assert spark.read.parquet(cache).count() == stored + 1
