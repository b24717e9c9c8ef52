"""Benchmark decontamination: find passages of test questions and answers in training documents.

Test items are normalised (A-Z to small letters, words of digits, small letters and characters beyond ASCII) and
cut into windows of consecutive words. One Aho-Corasick automaton holds all windows, so each document
is scanned once however many items there are. Matches are mapped back to character offsets in the original text.

Edge cases: NULL or empty documents have no words and are clean; an item with fewer words than a window is one
window of its own length; an item without words matches nothing; repeated items count once per ``item_id``;
items with a NULL id mark words but are not listed. An empty item table leaves every document clean.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm.tables import append_column, read_table

WINDOW_WORDS = 10
#: Test items are sent to the executors in blocks of at most this many bytes of text; each block is one scan.
BLOCK_BYTES = 16_000_000

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
#: Small letters for A-Z; a space for every other ASCII character outside words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

LEAK_TYPE = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _automaton(items: list[tuple[str | None, str | None]], window_words: int) -> ahocorasick.Automaton:
    """Windows as keys, each with its number of words and the ids of its items."""
    windows: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = normal_words(text)
        size = min(window_words, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            # One character per byte keeps the automaton and the scanned text in step.
            key = f" {b' '.join(words[i:i + size]).decode('latin-1')} "
            windows.setdefault(key, (size, set()))[1].add(item_id)
    found = ahocorasick.Automaton()
    for key, (size, ids) in windows.items():
        found.add_word(key, (size, ids - {None}))
    found.make_automaton()
    return found


def _scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int, list[str], list[dict]]:
    words = normal_words(text)
    line = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(line)) if len(automaton) and words else []
    if not matches:
        return len(words), 0, [], []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    ids: set[str] = set()
    for end, (size, item_ids) in matches:
        after = int(np.searchsorted(spaces, end))  # words before the space that closes the match
        change[after - size] += 1
        change[after] -= 1
        ids |= item_ids
    hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
    places = [m.span() for m in _WORD.finditer(text or "")]
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges]
    return len(words), int(hit.sum()), sorted(ids), spans


def _item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size, fetched one block at a time."""
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).distinct()
    total = rows.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    n = 1 + int(total // block_bytes)
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(n))
    return (rows.where(place == i).collect() for i in range(n))


def with_leaks(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", out: str = "leaks", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the struct ``out``: number of words, words inside test windows, ids of the items and character spans.

    Test sets are small next to a corpus. A set above ``block_bytes`` is scanned for in several blocks, one
    struct per block, which are merged at the end.
    """
    sc = documents.sparkSession.sparkContext
    columns = []
    scanned = documents
    for number, block in enumerate(_item_blocks(items, item_id, item_text, block_bytes)):
        shared = sc.broadcast([tuple(row) for row in block])
        cache: dict[str, ahocorasick.Automaton] = {}

        def scan(batch: pa.RecordBatch, shared=shared, cache=cache) -> pa.Array:
            if "automaton" not in cache:
                cache["automaton"] = _automaton(shared.value, window_words)
            found = [_scan(t, cache["automaton"]) for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            n_words, n_hit, ids, spans = zip(*found, strict=True) if found else ((), (), (), ())
            return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(ids, pa.list_(pa.string())),
                                               pa.array(spans, pa.list_(_SPAN))], names=LEAK_TYPE.names)

        columns.append(out if not number else f"{out}_block_{number}")
        scanned = append_column(scanned, columns[-1], LEAK_TYPE, scan)
    return scanned if len(columns) == 1 else _merged(scanned, columns, text)


def _merged(scanned: DataFrame, columns: list[str], text: str) -> DataFrame:
    """One struct from those of several blocks: spans united, words inside them counted again."""
    def merge(batch: pa.RecordBatch) -> pa.Array:
        texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
        parts = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in columns]
        rows = []
        for t, *found in zip(texts, *parts, strict=True):
            places = np.array([m.span() for m in _WORD.finditer(t or "")], dtype=np.int64).reshape(-1, 2)
            hit = np.zeros(len(places) + 2, dtype=bool)
            for span in (s for x in found for s in x["spans"]):
                hit[1:-1] |= (places[:, 0] >= span["start"]) & (places[:, 1] <= span["end"])
            edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
            rows.append({"n_words": len(places), "n_hit": int(hit.sum()), "item_ids": sorted({i for x in found for i in x["item_ids"]}),
                         "spans": [{"start": int(places[a][0]), "end": int(places[b - 1][1])} for a, b in edges]})
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))])
        return pa.array(rows, kind)

    merged = f"{columns[0]}_merged"
    return append_column(scanned, merged, LEAK_TYPE, merge).drop(*columns).withColumnRenamed(merged, columns[0])


def run_benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats test items, and which."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = with_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "leaks.item_ids"), 256).alias("items_sha256"),
                        (F.col("leaks.n_hit") > 0).alias("contaminated"), "leaks.spans")
