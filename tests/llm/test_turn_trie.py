"""The conversation trie against one built in plain Python. All conversations are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from intakeflow.llm.turn_trie import ending_digests, trie_nodes, turn_paths

SCHEMA = "conv_id long, turn long, role string, text string, parent binary"


def plain_nodes(conversations):
    """Nodes of {conv_id: [(role, text), ...]} as (conv_id, depth): its other values."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    below = {k: [0, 0, 0] for k in members}  # children, leaves, saved
    for key in sorted(members, key=len, reverse=True):
        held = below[key]
        held[1] = held[1] or 1
        held[2] += (len(members[key]) - 1) * len(key[-1][1].encode()) if key else 0
        if key:
            above = below[key[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + held[1], above[2] + held[2]
    return {(min(m), len(k)): (min(members[k[:-1]]) if k else None, len(m), *below[k],
                               hashlib.sha256(",".join(map(str, sorted(ends.get(k, [])))).encode()).hexdigest())
            for k, m in members.items()}


def nodes(paths, most):
    none = hashlib.sha256(b"").hexdigest()
    rows = trie_nodes(paths, most).join(ending_digests(paths, 7), "ending", "left").collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                                   r.ends_sha256 or none) for r in rows}


@pytest.mark.parametrize("most", [4, 60, 100_000])
def test_nodes_equal_a_plain_trie(spark, most):
    rng = random.Random(3)
    said = [("user", f"question {i} ñ" * (i % 3 + 1)) for i in range(3)] + [("", ""), ("assistant", "yes"), ("as", "sistantyes")]
    long = [rng.choice(said) for _ in range(120)]
    conversations = {c: [rng.choice(said) for _ in range(rng.randint(0, 6))] for c in range(150)}
    conversations |= {200 + i: long[:60] for i in range(40)} | {300 + i: long[: 3 * i] + [said[i % 6]] for i in range(40)}
    rows = [(c, t if t else None, r or None, x or None, None) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "of no conversation", None)]
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 5]], "conv_id long")
    paths = turn_paths(spark.createDataFrame(rows, SCHEMA), ids)
    assert nodes(paths, most) == plain_nodes(conversations)


def test_empty_table_and_turnless_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie_nodes(turn_paths(none)).count() == 0
    ids = spark.createDataFrame([(9,), (4,)], "conv_id long")
    assert nodes(turn_paths(none, ids), 10) == plain_nodes({4: [], 9: []})


def test_repeated_rows_and_equal_turn_numbers_keep_every_turn(spark):
    rows = [(1, 0, "user", "b", None), (1, 0, "user", "a", None), (1, 0, "user", "a", None), (2, 0, "user", "a", None)]
    first = turn_paths(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id").collect()
    again = turn_paths(spark.createDataFrame(rows[::-1], SCHEMA)).orderBy("conv_id").collect()
    assert first == again and [len(r.sizes) for r in first] == [3, 1]
    assert turn_paths(spark.createDataFrame(rows, SCHEMA)).agg(F.sum(F.size("sizes"))).first()[0] == 4
