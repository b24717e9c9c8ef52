"""Exact removal of repeated substrings, built block by block over a difference cover.

Every byte covered by a string of ``length`` bytes that also starts earlier in the corpus is removed. Sorting all suffixes of a
large corpus at once is out of reach, so the work is cut down in three steps:

1. Cover sample. Positions are sampled by a difference cover: for any two positions some small shift brings both onto sampled
   places. If two long strings are equal, shorter strings at such places are equal too. The sampled strings are ranked first;
   all that counts here is whether a rank is shared.
2. Suffix buckets. Only suffixes near a shared sample can repeat. They are dealt into buckets and one bucket at a time is sorted;
   within equal strings the earliest stays. Strings are compared by 64-bit hashes of all their bytes.
3. Every text is cut by the marks that its suffixes got back.

Tasks exchange packed arrays of hashes and one bit per answer. Texts are packed into chunks and written once, bucketed, so
they are not shuffled again. Texts that repeat a whole earlier text are decided by a hash of the text.

Edge cases: NULL and empty texts have no bytes; texts shorter than ``length`` lose nothing; matches never cross texts; earlier
means smaller id, rows without an id come last, and of rows that repeat both id and text one keeps its text.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.similar_sets import by_group
from ledgerwatch.llm.tables import read_table, shuffle_partitions, written
from ledgerwatch.llm.text_arrays import byte_slices, mix, running_sums, substring_hashes
from ledgerwatch.session import shared_dir

LENGTH = 100
#: A difference cover: every number modulo 57 is the difference of two of these.
COVER_MODULUS = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
CHUNK_BYTES = 2_000_000
NO_ID = 2**63 - 1


class _Chunk:
    """The texts of one packed chunk with the places that the steps agree on."""

    def __init__(self, data: bytes, lengths: list[int], copies: list[int], length: int, buckets: int):
        self.data = np.frombuffer(data, dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(np.array(lengths, dtype=np.int64))])
        self.sums, self.length, self.buckets = running_sums(self.data), length, buckets
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.left = self.offsets[1:][self.row] - np.arange(len(self.data))  # bytes from here to the end of the text
        self.fresh = ~np.isin(np.arange(len(lengths)), copies)

    def _dealt(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order that puts hashes of the same bucket together, and where each bucket begins."""
        bucket = (hashes >> np.uint64(32)) % np.uint64(self.buckets)
        order = np.argsort(bucket.astype(np.int32), kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(self.buckets + 1))

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled places and the hashes of the strings there."""
        size = self.length - COVER_MODULUS + 1
        place = np.arange(len(self.data)) - self.offsets[:-1][self.row]
        sampled = np.zeros(COVER_MODULUS, dtype=bool)
        sampled[list(COVER)] = True
        at = np.flatnonzero(sampled[place % COVER_MODULUS] & (self.left >= size) & self.fresh[self.row])
        return at, substring_hashes(self.sums, at, at + size)

    def suffixes(self, shared: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places that may repeat, given the answers for the samples, and the hashes of their strings."""
        at, hashes = self.samples()
        near = np.zeros(len(self.data) + 1, dtype=np.int64)
        marked = at[self.answers(hashes, shared)]
        np.add.at(near, np.maximum(marked - COVER_MODULUS + 1, 0), 1)
        np.add.at(near, marked + 1, -1)
        start = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (self.left >= self.length) & self.fresh[self.row])
        return start, substring_hashes(self.sums, start, start + self.length)

    def dealt_unique(self, hashes: np.ndarray):
        """Each different hash once, at its first place, by bucket: bucket, hashes, places."""
        unique, first = np.unique(hashes, return_index=True)
        order, begins = self._dealt(unique)
        for bucket in np.flatnonzero(np.diff(begins)).tolist():
            own = order[begins[bucket]:begins[bucket + 1]]
            yield bucket, unique[own], first[own]

    def answers(self, hashes: np.ndarray, bits: dict[int, bytes], earlier_only: bool = False) -> np.ndarray:
        """Bring the answers of all buckets back to the places they belong to and add what this chunk knows itself.

        True where the hash occurs at another place, or with ``earlier_only`` at an earlier one.
        """
        unique, first, inverse, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        order, begins = self._dealt(unique)
        elsewhere = np.zeros(len(unique), dtype=bool)
        for bucket, packed in bits.items():
            own = order[begins[bucket]:begins[bucket + 1]]
            elsewhere[own] = np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=len(own)).astype(bool)
        here = np.arange(len(hashes)) != first[inverse] if earlier_only else count[inverse] > 1
        return elsewhere[inverse] | here


def _packed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Texts in chunks of about ``CHUNK_BYTES``: ids in order, a hash of each text, lengths and all bytes."""
    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, offsets in byte_slices(batch.column(1), CHUNK_BYTES):
                order = np.argsort(ids[first:end], kind="stable")
                lengths = np.diff(offsets)
                names = substring_hashes(running_sums(data), offsets[:-1], offsets[1:])
                parts = [data[offsets[i]:offsets[i + 1]].tobytes() for i in order.tolist()]
                yield pa.RecordBatch.from_pydict({"chunk": [number], "ids": [ids[first:end][order]], "names": [names[order].view(np.int64)], "lengths": [lengths[order]], "data": [b"".join(parts)]}, schema=_PACKED)
                number += 1

    rows = documents.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(pack, "chunk long, ids array<long>, names array<long>, lengths array<long>, data binary")


_PACKED = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("names", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("data", pa.binary())])


def _later_copies(chunks: DataFrame, length: int) -> DataFrame:
    """Texts that repeat a whole earlier text: ``chunk`` and their places in it."""
    texts = chunks.select("chunk", F.posexplode(F.arrays_zip("ids", "names", "lengths")).alias("place", "t")).select("chunk", "place", "t.*").where(F.col("lengths") >= length)
    position = F.struct("ids", "chunk", "place")
    first = texts.groupBy("names", "lengths").agg(F.min(position).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = texts.join(first, ["names", "lengths"]).where(position != F.col("first"))
    return later.groupBy("chunk").agg(F.collect_list("place").alias("copies"))


def repeated_substrings(documents: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``removed`` (byte ranges, in order) and ``kept_sha256`` of the bytes that stay."""
    if length < COVER_MODULUS:
        raise ValueError(f"length must be at least {COVER_MODULUS}")
    spark = documents.sparkSession
    buckets = shuffle_partitions(spark)
    name = f"text_chunks_{uuid.uuid4().hex}"
    _packed(documents, doc_id, text).write.option("path", f"{shared_dir(spark)}/text-tables/{name}").option("compression", "zstd").bucketBy(buckets, "chunk").saveAsTable(name)
    chunks = spark.table(name)
    copies = written(_later_copies(chunks, length), "text-copies")

    def opened(row: dict) -> _Chunk:
        return _Chunk(row["data"], row["lengths"], row["copies"] or [], length, buckets)

    def bits(answers: list[dict] | None) -> dict[int, bytes]:
        return {a["bucket"]: a["bits"] for a in answers or []}

    def deal_samples(batches):
        for row in (r for batch in batches for r in _rows(batch)):
            chunk = opened(row)
            for bucket, hashes, _ in chunk.dealt_unique(chunk.samples()[1]):
                # The bucket already tells part of the hash; a rare mix-up of the rest only sends a suffix on to the exact step.
                yield pa.RecordBatch.from_pydict({"group": [bucket], "chunk": [row["chunk"]], "hashes": [hashes.astype(np.uint32).tobytes()]})

    def shared_samples(table: pa.Table) -> pa.RecordBatch:
        parts = [np.frombuffer(h, dtype=np.uint32) for h in table["hashes"].to_pylist()]
        _, inverse, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        return _answers(table, parts, count[inverse] > 1)

    def deal_suffixes(batches):
        for row in (r for batch in batches for r in _rows(batch)):
            chunk = opened(row)
            start, hashes = chunk.suffixes(bits(row["shared"]))
            ids = np.array(row["ids"], dtype=np.int64)
            for bucket, own, first in chunk.dealt_unique(hashes):
                rows, of = np.unique(chunk.row[start[first]], return_inverse=True)
                yield pa.RecordBatch.from_pydict({"group": [bucket], "chunk": [row["chunk"]], "hashes": [own.tobytes()], "ids": [ids[rows].tobytes()], "of": [of.astype(np.uint32).tobytes()]})

    def earlier_suffixes(table: pa.Table) -> pa.RecordBatch:
        parts = [np.frombuffer(h, dtype=np.uint64) for h in table["hashes"].to_pylist()]
        ids = [np.frombuffer(i, dtype=np.int64)[np.frombuffer(o, dtype=np.uint32)] for i, o in zip(table["ids"].to_pylist(), table["of"].to_pylist(), strict=True)]
        hashes, chunk = np.concatenate(parts), np.repeat(table["chunk"].to_numpy(), [len(p) for p in parts])
        order = np.lexsort((chunk, np.concatenate(ids), hashes))
        again = np.zeros(len(hashes), dtype=bool)
        again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        return _answers(table, parts, again)

    def cut(batches):
        for row in (r for batch in batches for r in _rows(batch)):
            chunk = opened(row)
            start, hashes = chunk.suffixes(bits(row["shared"]))
            start = start[chunk.answers(hashes, bits(row["earlier"]), earlier_only=True)]
            cover = np.zeros(len(chunk.data) + 1, dtype=np.int64)
            cover[start] += 1
            np.add.at(cover, start + length, -1)
            gone = (np.cumsum(cover)[:-1] > 0) | ~chunk.fresh[chunk.row]
            out = []
            for i, (a, b) in enumerate(zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), strict=True)):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8))).reshape(-1, 2)
                out.append({"doc_id": row["ids"][i] if row["ids"][i] != NO_ID else None, "n_bytes": b - a, "removed": [{"start": s, "end": e} for s, e in edges.tolist()],
                            "kept_sha256": hashlib.sha256(chunk.data[a:b][~gone[a:b]].tobytes()).hexdigest()})
            yield pa.RecordBatch.from_pylist(out, schema=_CUT)

    known = chunks.join(copies, "chunk", "left")
    dealt = known.mapInArrow(deal_samples, "group long, chunk long, hashes binary")
    shared = written(_by_chunk(by_group(dealt, shared_samples, _ANSWER), "shared"), "shared-samples")
    known = known.join(shared, "chunk", "left")
    dealt = known.mapInArrow(deal_suffixes, "group long, chunk long, hashes binary, ids binary, of binary")
    earlier = written(_by_chunk(by_group(dealt, earlier_suffixes, _ANSWER), "earlier"), "earlier-suffixes")
    result = written(known.join(earlier, "chunk", "left").mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept_sha256 string"), "cut-texts")
    spark.sql(f"DROP TABLE {name}")
    return result


_ANSWER = "chunk long, bucket long, bits binary"
_CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept_sha256", pa.string())])


def _rows(batch: pa.RecordBatch):
    """Rows one at a time, so that only one chunk is unpacked."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _answers(table: pa.Table, parts: list[np.ndarray], yes: np.ndarray) -> pa.RecordBatch:
    """One bit for every hash, in the order in which each chunk sent them."""
    ends = np.cumsum([len(p) for p in parts])
    bits = [np.packbits(yes[end - len(p):end]).tobytes() for end, p in zip(ends, parts, strict=True)]
    return pa.RecordBatch.from_arrays([table["chunk"].combine_chunks(), table["group"].combine_chunks(), pa.array(bits, pa.binary())], names=["chunk", "bucket", "bits"])


def _by_chunk(answers: DataFrame, name: str) -> DataFrame:
    return answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "bits")).alias(name))


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in a 100-byte string seen earlier, and a checksum of the rest."""
    cut = repeated_substrings(read_table(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256", "removed")
