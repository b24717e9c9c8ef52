import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import dataset_manifest as manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """Root of the nodes and, per leaf, its siblings level by level."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [(nodes[a:a + 8], below[a:a + 8]) for a in range(0, len(nodes), 8)]
        for run, leaves in runs:
            for place, own in enumerate(leaves):
                for leaf in own:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
        nodes, below = [_hash("".join(run)) for run, _ in runs], [sum(leaves, []) for _, leaves in runs]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for group, number, digest in rows:
        groups.setdefault(group, []).append((number is not None, number, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [r[2] for r in sorted(groups[g])] for g in names}
    trees = {g: _tree(leaves[g]) for g in names}
    root, tops = _tree([trees[g][0] for g in names])
    return root, sorted((leaf, trees[g][0], path + top) for g, top in zip(names, tops, strict=True) for leaf, path in zip(leaves[g], trees[g][1], strict=True))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 9}, {None: 3, "": 65, "é": 1, "a": 1300, "z": 512, **{f"g{i}": 2 for i in range(9)}}])
def test_witnesses_equal_a_tree_built_by_hand(spark, sizes):
    rows = [(g, None if i == 1 else i // 2, _hash(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame([(*r, {"k": "v"}, "clash", 7) for r in rows], "name string, number long, digest string, place map<string,string>, root string, tree int") \
        .repartition(5)
    found = manifest.with_witnesses(frame, F.col("name"), F.col("number"), F.col("digest")).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("witness"))).collect()
    root, expected = _expected(rows)
    assert sorted((r.leaf, r.subroot, [tuple(s) for s in r.witness]) for r in found) == expected
    assert {r.root for r in found} == {root} == {r.folded for r in found}
    assert {(r.tree, r.place["k"], r.leaf == r.digest) for r in found} == {(7, "v", True)}


def test_a_changed_or_moved_row_does_not_lead_to_the_root(spark):
    rows = [("a", i, _hash(str(i))) for i in range(20)]
    frame = spark.createDataFrame(rows, "name string, number long, digest string")
    proven = manifest.with_witnesses(frame, F.col("name"), F.col("number"), F.col("digest"))
    forged = proven.withColumn("digest", F.when(F.col("number") == 3, F.lit(_hash("other"))).when(F.col("number") == 4, F.lit(_hash("5"))).otherwise(F.col("digest")))
    wrong = forged.where(manifest.folded_root(F.col("digest"), F.col("witness")) != F.col("root"))
    assert sorted(r.number for r in wrong.collect()) == [3, 4]


def test_no_rows_give_no_witnesses(spark):
    none = spark.createDataFrame([], "name string, number long, digest string")
    assert manifest.with_witnesses(none, F.col("name"), F.col("number"), F.col("digest")).count() == 0


def test_row_digest_tells_null_from_text_and_counts_bytes(spark):
    row = spark.createDataFrame([(12, None, "é-")], "a long, b string, c string").select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).first()
    assert row.d == _hash("2:12-3:é-")
