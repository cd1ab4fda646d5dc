"""Rules, source mixing and page verdicts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from intakeflow.llm.host_trust import HostRule, judge_pages, spread
from intakeflow.llm.rule_ledger import RULES, ablation, ledger, passes
from intakeflow.llm.source_mix import mixed_documents, taken_words

from .texts import ODD, WORD, documents, prose


def test_ledger_measures_texts(spark):
    line = " ".join(prose(5, 9))
    texts = [*ODD, f"{line}\n{line}\n \n{line} ", "# a | b <c> é 日本\r\n" * 3, " ".join(prose(6, 200)), "LOUD WORDS " * 30]
    rows = ledger(documents(spark, texts)).withColumn("kept", passes("2026-01"))
    got = {r.doc_id: r for r in rows.collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        seen = Counter(tuple(words[k: k + 8]) for k in range(len(words) - 7))
        held = {k + j for k in range(len(words) - 7) if seen[tuple(words[k: k + 8])] > 1 for j in range(8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(held))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert bool(r.failures & 1) == (len(words) < 20) and bool(r.failures & 2) == (100 * len(held) > 30 * len(words))
    assert got[len(ODD) + 2].kept and not got[len(ODD) + 3].kept
    found = {r.rule: r for r in ablation(rows, "2026-01").collect()}
    for bit, rule in enumerate(RULES):
        assert found[rule.name].failed == sum(r.failures >> bit & 1 for r in got.values())
        assert found[rule.name].only_by_it == sum(r.failures == 1 << bit for r in got.values())


def test_mix_reaches_targets(spark):
    names = [None, "a", "b", "B", "c"]
    texts = [" ".join(prose(i, 5 + i % 60)) for i in range(1500)] + ODD[:5]
    sources = [names[0] if i % 10 == 0 else names[1] if i % 2 else names[2 + i % 3] for i in range(len(texts))]
    docs = documents(spark, texts, sources=sources).withColumnRenamed("n_chars", "size")
    rows = taken_words(docs, [3, 1, 2]).collect()
    sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight, target, left = {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    while True:
        total = sum(w for s, w in weight.items() if s not in target)
        above = [s for s in weight if s not in target and left * weight[s] / total > 2 * sizes[s]]
        if not above:
            break
        target |= {s: 2.0 * sizes[s] for s in above}
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    target |= {s: left * weight[s] / total for s in weight if s not in target}
    taken = Counter()
    for r in rows:
        source = sources[r.doc_id]
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and r.source_size == sizes[source]
        assert abs(r.target - target[source]) < 1e-6 * target[source] and 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert len(rows) == len(texts) and all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in target)
    mixed = mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(taken.values())
    assert mixed_documents(documents(spark, []), [1]).count() == 0


def test_pages_follow_the_longest_rule_then_links(spark):
    rules = [HostRule("com", "/", "allow"), HostRule("example.com", "/en/", "block"), HostRule("bad.net", "/", "block")]
    link = '<a class=x HREF="{}">'.format
    pages = [("http://Example.COM/en/1?x", None), ("https://a.example.com/de", link("https://friend.org/")), ("x://notexample.com/en/", ""),
             ("http://bad.net/x", ""), ("http://shill.org/", link("//BAD.net/a") * 2), ("http://friend.org", link("/local")),
             (None, None), ("no scheme", ""), ("http://com", ""), ("http://plain.org/#://bad.net/", link("http://shop.org"))]
    frame = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(frame, rules).collect()}
    assert got == {
        0: ("example.com", "/en/1", "example.com/en/", "block"), 1: ("a.example.com", "/de", "com/", "allow"),
        2: ("notexample.com", "/en/", "com/", "allow"), 3: ("bad.net", "/x", "bad.net/", "block"),
        4: ("shill.org", "/", None, "block"), 5: ("friend.org", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("com", "", None, "allow"), 9: ("plain.org", "/", None, "allow")}


def test_a_small_walk_goes_on_beside_a_large_one(spark):
    edges = spark.createDataFrame([("distrust", "bad", "near", 1), ("distrust", "near", "far", 1)], "walk string, src string, dst string, links long")
    seeds = [("trust", f"h{i}", 1.0) for i in range(200)] + [("distrust", "bad", 1.0)]
    got = {r.host: r.mass for r in spread(edges, spark.createDataFrame(seeds, "walk string, host string, mass double")).collect()}
    assert abs(got["far"] - 0.15 * 0.85 ** 2) < 1e-12


def test_mix_without_ids_reaches_targets(spark):
    docs = documents(spark, [" ".join(prose(i, 20)) for i in range(1200)], sources=["ab"[i % 2] for i in range(1200)])
    rows = taken_words(docs.withColumn("doc_id", F.lit(None).cast("long")), [3, 1]).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert len(rows) == 2 and all(abs(r.taken - r.target) < 0.02 * r.target for r in rows)
    clashing = docs.withColumns({"copies": F.lit(1), "rate": F.lit(2), "lot": F.lit(3), "row": F.lit(4), "a-b": F.lit(5)})
    mixed = mixed_documents(clashing, [3, 1])
    assert mixed.columns == clashing.columns and mixed.where("lot = 3 and copies = 1 and row = 4").count() == mixed.count() > 0


def test_walks_equal_plain_python(spark):
    rng = random.Random(3)
    links = Counter((rng.randrange(30), rng.randrange(30)) for _ in range(120))
    edges = [(f"h{a}", f"h{b}", n) for (a, b), n in links.items() if a != b]
    seeds = {f"h{i}": rng.random() for i in range(5)}
    moving, want = dict(seeds), Counter()
    for _ in range(200):
        passed = Counter()
        for a, b, n in edges:
            passed[b] += 0.85 * moving.get(a, 0) * n / sum(m for c, _, m in edges if c == a)
        want.update({h: 0.15 * m for h, m in passed.items()})
        moving = passed
    got = spread(spark.createDataFrame([("w", *e) for e in edges], "walk string, src string, dst string, links long"),
                 spark.createDataFrame([("w", *s) for s in seeds.items()], "walk string, host string, mass double"))
    found = {r.host: r.mass for r in got.collect()}
    assert sum(abs(found.get(h, 0) - m) for h, m in want.items()) < 0.01 * sum(seeds.values())


def test_a_partly_blocked_host_spreads_distrust_but_keeps_its_other_pages(spark):
    pages = [(i, "http://mixed.org/" + ("bad/" if i < 4 else "good/"), "") for i in range(10)]
    pages += [(10, "http://friend.org/", "<a href='http://mixed.org/bad/'>")]
    frame = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r.page_id: r.verdict for r in judge_pages(frame, [HostRule("mixed.org", "/bad/", "block")]).collect()}
    assert [got[i] for i in range(11)] == ["block"] * 4 + ["allow"] * 6 + ["block"]
    assert judge_pages(frame.limit(0), [HostRule("a", "/", "block")]).count() == 0
