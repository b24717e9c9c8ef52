import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import conversation_trie as trie


def _expected(conversations):
    """The trie built turn by turn from {id: [(role, text), ...]}."""
    members, ends = {}, {}
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    rows = []
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        digest = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        rows.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


def _found(spark, conversations, **options):
    # Made-up turns; an id without turns only appears among the members.
    rows = [(c, i, r, t, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in trie.prefix_trie(trie.numbered_turns(frame), members, **options).collect()), key=str)


def _random_conversations(seed, n, far=1):
    rng = random.Random(seed)
    return {far * i - 50: [(rng.choice("ab"), rng.choice(["", "x y", "x  y", "long text here", "é\nz"])) for _ in range(rng.randrange(7))] for i in range(n)}


def test_trie_equals_one_built_turn_by_turn(spark):
    conversations = _random_conversations(1, 300)
    assert _found(spark, conversations) == _expected(conversations)


@pytest.mark.parametrize("segment", [2, 3])
def test_long_conversations_and_long_tours_are_split(spark, monkeypatch, segment):
    monkeypatch.setattr(trie, "SEGMENT_TURNS", segment)
    conversations = _random_conversations(segment, 60, far=1000) | {7: [("a", "same")] * 9, 8: [("a", "same")] * 9}
    assert _found(spark, conversations, list_limit=40) == _expected(conversations)


def test_turns_without_order_role_or_text(spark):
    frame = spark.createDataFrame([(1, 2, "a", "late"), (1, None, None, None), (1, 2, "a", "late"), (None, 0, "a", "lost")], "conv_id long, turn long, role string, text string")
    found = sorted(tuple(r) for r in trie.numbered_turns(frame).collect())
    assert found == [(1, 1, "", ""), (1, 2, "a", "late"), (1, 3, "a", "late")]


def test_no_conversations_and_conversations_without_turns(spark):
    assert _found(spark, {}) == []
    assert _found(spark, {4: [], 3: []}) == _expected({4: [], 3: []})


def test_list_ranks_count_steps_to_the_end(spark):
    order = random.Random(2).sample(range(1000), 500)
    arcs = spark.createDataFrame([(a, b, 1 + a % 3) for a, b in zip(order, [*order[1:], -1], strict=True)], "arc long, next long, steps long")
    expected, total = {}, 0
    for a in reversed(order):
        total += 1 + a % 3
        expected[a] = total
    assert {r.arc: r.steps for r in trie.ranked_list(arcs, limit=200).select("arc", F.col("steps")).collect()} == expected
