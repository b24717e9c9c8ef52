import re
from collections import defaultdict

import numpy as np

from ledgerwatch.llm import line_dedup, near_duplicates, similar_sets
from text_rows import odd_documents, sentence


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return set(zip(*[words[k:] for k in range(5)], strict=False)) if len(words) >= 5 else {tuple(words)} - {()}


def _groups(rows, percent):
    """Smallest reachable id of every id, from all pairs."""
    sets = [(i, _shingles(t)) for i, t in rows]
    name = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= percent * len(a | b) and name[j] < name[i]:
                    name[i], changed = name[j], True
    return name


def test_near_duplicate_groups_equal_all_pairs(spark):
    documents = odd_documents(spark)
    expected = _groups([(r.doc_id, r.text) for r in documents.collect()], 85)
    found = near_duplicates.near_duplicate_groups(documents, near_duplicates.NearDuplicateConfig(percent=85)).collect()
    assert len(found) == documents.count()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.n_shingles for r in found if r.doc_id in (50, 51, 56)} == {0}


def test_no_documents_give_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(odd_documents(spark).limit(0)).count() == 0


def test_large_groups_of_equal_signatures_are_cut_but_stay_connected(spark):
    members = spark.range(50).selectExpr("7L AS group", "id AS item", "id AS known")
    signatures = spark.range(50).selectExpr("id AS item", "array(1, 1, 1) AS signature")
    groups = defaultdict(set)
    for r in similar_sets.bounded_groups(members, signatures, 1.0, limit=10)[0].collect():
        groups[r.group].add(r.item)
    assert max(map(len, groups.values())) <= 20
    assert set.union(*groups.values()) == set(range(50)) and set.intersection(*groups.values()) == {0}


def test_groups_of_two_thousand_are_compared_without_branching(spark):
    members = spark.range(2000).selectExpr("7L AS group", "id AS item", "id AS known")
    signatures = spark.range(2000).selectExpr("id AS item", "array(int(id), 1, 1) AS signature")
    groups, crowded, depth = similar_sets.bounded_groups(members, signatures, 1.2)
    assert (groups.count(), crowded.count(), depth) == (2000, 0, 0)


def test_shared_elements_are_counted_in_slices(monkeypatch):
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 400, size, dtype=np.uint64)) for size in (1, 30, 200, 300, 390)]
    monkeypatch.setattr(similar_sets, "COUNTED_ELEMENTS", 100)
    assert similar_sets._shared_counts(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_near_copies_among_thousands_of_texts_with_a_shared_passage(spark):
    import random

    rng = random.Random(11)
    shared = sentence(rng, 170)
    texts = [f"{shared} {sentence(rng, 34, 10**9)}" for _ in range(2400)]
    for i in range(600):  # 85.2 percent of the shingles stay
        texts.append(" ".join([*texts[i].split()[:-16], sentence(rng, 16, 10**9)]))
    # Texts that share nothing but the passage are far below the threshold; all others are compared.
    sets, holders = [_shingles(t) for t in texts], defaultdict(list)
    for i, shingles in enumerate(sets):
        for s in shingles - _shingles(shared):
            holders[s].append(i)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    expected = {b: a for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert len(expected) == 600
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(documents, near_duplicates.NearDuplicateConfig(percent=85)).where("doc_id != component_id")
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_components_follow_long_chains(spark):
    links = spark.range(1, 40).selectExpr("id AS item", "id - 1 AS other").unionByName(spark.createDataFrame([(100, 101)], "item long, other long"))
    found = {r.item: r.component for r in similar_sets.components(links).collect()}
    assert found == {i: 0 for i in range(1, 40)} | {101: 100}


def test_lines_that_resemble_an_earlier_line_are_removed(spark):
    import random

    rng = random.Random(3)
    lines = [sentence(rng, 20) for _ in range(30)]
    near = lines[0].split()
    near[4] = "changed"
    texts = ["\n".join(lines[:10] + ["one two"]), "\n".join([*lines[10:20], " ".join(near), "one two", "two one", "--", "--", lines[5].upper()]), None, "", "\n".join(lines[20:])]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, line int")
    removed = {(r.doc_id, r.line) for r in line_dedup.repeated_lines(documents).collect()}
    assert removed == {(1, 10), (1, 11), (1, 15)}
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents).collect()}
    assert cleaned == {**dict(enumerate(texts)), 1: "\n".join([*lines[10:20], "two one", "--", "--"])}
    assert line_dedup.repeated_lines(documents.limit(0)).count() == 0


def test_repeated_lines_equal_all_pairs(spark):
    import random

    rng = random.Random(8)
    lines = []
    for _ in range(25):
        words = sentence(rng, rng.randrange(8, 90), 10**6).split()
        for _ in range(6):  # each copy drifts further from the first
            lines.append(" ".join(words))
            for _ in range(len(words) // 16 + 1):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    rng.shuffle(lines)
    sets = [set(line.split()) for line in lines]
    expected = {(i // 5, i % 5) for i, a in enumerate(sets) if any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:i])}
    documents = spark.createDataFrame([(i // 5, "\n".join(lines[i:i + 5])) for i in range(0, len(lines), 5)], "doc_id long, text string")
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(documents).collect()} == expected


def test_near_copies_of_one_line_do_not_form_all_pairs(spark, monkeypatch):
    import random

    rng = random.Random(4)
    words = sentence(rng, 60, 10**6).split()
    copies = [" ".join(words)]
    for i in range(400):
        copies.append(" ".join([*words[:i % 60], f"x{i}", *words[i % 60 + 1:]]))
    rows = {}

    def counted(df, name, write=line_dedup.written):
        table = write(df, name)
        rows[name] = rows.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(line_dedup, "written", counted)
    documents = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(documents).collect()} == set(range(1, 401))
    assert rows["line-pairs"] <= 4 * len(copies)


def test_lines_without_a_likely_copy_are_not_read_again(spark):
    lines = spark.range(20_000).selectExpr("id AS row", "0 AS line", "'text' AS content")
    found = {r.row for r in line_dedup._marked(lines, lines.where("row % 100 = 0").select("row", "line")).collect()}
    assert set(range(0, 20_000, 100)) <= found and len(found) < 220
