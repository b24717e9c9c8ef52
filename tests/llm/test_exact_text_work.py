import hashlib
import random
import re

import sentencepiece
from pyspark.sql import functions as F

from ledgerwatch.llm import decontamination, license_scan, quality_rules, sentence_pieces, sharding, substring_dedup, warc_archive
from text_rows import odd_documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_cover_holds_every_difference():
    size = substring_dedup.COVER_MODULUS
    assert {(a - b) % size for a in substring_dedup.COVER for b in substring_dedup.COVER} == set(range(size))


def test_repeated_substrings_equal_a_scan_of_all_strings(spark):
    documents = odd_documents(spark).dropDuplicates(["doc_id"])
    seen, expected = set(), {}
    for row in documents.orderBy("doc_id").collect():
        data = (row.text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        expected[row.doc_id] = (len(data), len(gone), hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest())
    found = substring_dedup.repeated_substrings(documents).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), r.kept_sha256) for r in found} == expected


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(5)
    unbroken = "".join(rng.choice("theandsoing") for _ in range(700))
    documents = odd_documents(spark).select("doc_id", "text").unionByName(spark.createDataFrame([(90, unbroken), (91, "日本 😀  two  spaces ")], "doc_id long, text string"))
    model = sentence_pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {}
    for r in sentence_pieces.encode_documents(documents, model, part_chars=200).orderBy("doc_id", "part").collect():
        assert r.restored
        found.setdefault(r.doc_id, []).append(list(r.ids))
    texts = {r.doc_id: r.text or "" for r in documents.dropDuplicates(["doc_id"]).collect() if r.doc_id != 3}
    assert {i: sum(found[i], []) for i in texts} == {i: library.encode(t) for i, t in texts.items()}
    assert len(found[90]) > 2


def test_pieces_are_found_with_few_lookups():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            Counted.lookups += 1
            return super().get(*args)

        def __contains__(self, key):
            Counted.lookups += 1
            return super().__contains__(key)

    coder = sentence_pieces.PieceCoder(sentence_pieces.read_model())
    coder.ids = Counted(coder.ids)
    rng = random.Random(6)
    text = sentence_pieces.marked(" ".join("".join(rng.choice("theandsoing") for _ in range(20)) for _ in range(300)))
    coder.encode_marked(text)
    assert Counted.lookups < 3 * len(text)


def test_license_phrases_stand_word_for_word(spark):
    rows = [(1, "Released under the MIT License. under-the mit license"), (2, "apache license, version 3"), (3, None), (4, "CC BY-NC 4.0; Apache License: Version 2"),
            (5, "this work is LICENSED under the GNU General Public License, version 3."), (5, "")]
    found = license_scan.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    labels = sorted((r.doc_id, r.n_words, [(s.label, s.first_word, s.exact) for s in r.spans]) for r in found)
    assert labels == [(1, 9, [("mit", 1, True), ("mit", 5, True)]), (2, 4, []), (3, 0, []), (4, 9, [("cc-by-nc", 0, True), ("apache-2", 5, True)]), (5, 0, []), (5, 12, [("gpl-3", 3, False)])]


def test_leaks_are_counted_by_words_in_any_number_of_blocks(spark):
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    items = spark.createDataFrame([("a", item), ("b", "Short, item"), ("c", None), ("b", "Short, item")], "item_id string, text string")
    rows = [(1, f"xx {item.upper()}! yy"), (2, "short item short  item"), (3, None), (4, "nothing here")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (1 << 20, 20):
        found = {r.doc_id: r.leaks for r in decontamination.with_leaks(documents, items, block_bytes=size).collect()}
        assert {i: (x.n_words, x.n_hit, x.item_ids) for i, x in found.items()} == {1: (15, 13, ["a"]), 2: (4, 4, ["b"]), 3: (0, 0, []), 4: (2, 0, [])}
        assert rows[0][1][found[1].spans[0].start:found[1].spans[0].end].lower() == item


def test_quality_counts_equal_a_plain_count(spark):
    documents = odd_documents(spark).unionByName(spark.createDataFrame([(70, "a b\na b\n\n\na b " + "x y z # " * 20, None, "")], "doc_id long, text string, lang string, n_words string"))
    for r in quality_rules.with_quality(documents, quality_rules.language_references(documents)).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = {w: 0 for w in windows}
        for w in windows:
            count[w] += 1
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (q.base_failed and q.kept)


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None), (4, "http://d", "é")], "page_id long, url string, html string")
    records = warc_archive.web_records(pages)
    path = f"{tmp_path}/archive"
    warc_archive.write_archive(records, path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    before = {(r.record_id, bytes(r.header), bytes(r.payload)) for r in records.collect()}
    back = warc_archive.read_archive(spark, path).collect()
    assert {(r.record_id, bytes(r.header), bytes(r.payload)) for r in back} == before
    for r in back:
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(block) - 4
    index = {r.record_id: (r.record_type, r.refers_to) for r in warc_archive.archive_index(spark, path).collect()}
    assert index == {"1": ("revisit", "2"), "2": ("response", None), "3": ("response", None), "4": ("response", None)}


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.range(1000).select(F.when(F.col("id") > 5, F.col("id")).alias("doc_id"), (F.col("id") % 50 + 1).alias("size"), F.lit(1).alias("shard"))
    found = sharding.byte_balanced_shards(rows, 7, F.col("size"), ["doc_id"]).collect()
    assert len(found) == 1000
    shards = {}
    for r in sorted(found, key=lambda r: r.byte_offset):
        shards.setdefault(r.shard, []).append(r)
    assert list(shards) == list(range(7)) and all([r.slot for r in s] == list(range(len(s))) for s in shards.values())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 100
    assert sharding.byte_balanced_shards(rows.limit(0), 7, F.col("size"), ["doc_id"]).count() == 0
