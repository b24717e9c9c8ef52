"""Document quality rules: simple counts plus the distance from what a language normally looks like.

Two histograms describe a document: how its characters spread over classes (small letters, capitals,
digits, punctuation, ...) and how often it uses the most common words of each language. Both are compared
with the mean histograms of each language by the Jensen-Shannon distance (0: equal, 1: nothing in common).
Shouting, symbol noise, tables and word lists lie far from every language.

Edge cases: NULL or empty text has no words and fails the word minimum; a text below ``min_words_compared``
words is judged by the counts alone, since its histograms are noise; NULL or unknown ``lang`` only keeps
a document out of the references. A corpus without any reference language is judged by the counts alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm.tables import append_column, read_table
from ledgerwatch.llm.text_arrays import (LOWER, NOT_SPACE, byte_slices, byte_table, mix, running_sums, shingle_hashes,
                                         substring_hashes, word_bounds)

#: The most frequent function words of each reference language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are with as be this have from or".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}


@dataclass(frozen=True)
class QualityConfig:
    """Limits of the rules. Distances run from 0 to 1."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_words_compared: int = 50
    max_char_distance: float = 0.25
    max_distance_sum: float = 0.48


_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
_CLASSES = ("small", "capital", "digit", "space", "stop", "mark", "symbol", "beyond_ascii")
_CONTINUATION = len(_CLASSES)
_CHAR_CLASS = np.full(256, _CLASSES.index("symbol"), dtype=np.int64)
_CHAR_CLASS[97:123] = _CLASSES.index("small")
_CHAR_CLASS[65:91] = _CLASSES.index("capital")
_CHAR_CLASS[48:58] = _CLASSES.index("digit")
_CHAR_CLASS[list(b" \t\n\x0b\x0c\r")] = _CLASSES.index("space")
_CHAR_CLASS[list(b".,;:'\"-()")] = _CLASSES.index("stop")
_CHAR_CLASS[list(b"!?")] = _CLASSES.index("mark")
_CHAR_CLASS[0xC0:] = _CLASSES.index("beyond_ascii")
_CHAR_CLASS[0x80:0xC0] = _CONTINUATION
_SYMBOLS = ~byte_table(b"#*$%&|<>")
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[97:123] = _LETTERS[65:91] = _LETTERS[128:] = True

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUALITY_TYPE = T.StructType([*[T.StructField(c, T.LongType()) for c in _COUNTS], T.StructField("base_failed", T.BooleanType()),
                             T.StructField("kept", T.BooleanType()), T.StructField("char_distance", T.DoubleType()),
                             T.StructField("word_distance", T.DoubleType()), T.StructField("nearest_lang", T.StringType())])


def _common_word_hashes() -> np.ndarray:
    data = "".join(_WORDS).encode()
    ends = np.cumsum([len(w.encode()) for w in _WORDS])
    return substring_hashes(running_sums(np.frombuffer(data, np.uint8)), np.concatenate([[0], ends[:-1]]), ends)


def _per_row(positions: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted ``positions`` fall into each row."""
    return np.diff(np.searchsorted(positions, row_offsets))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: the key occurs elsewhere too; the key occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    anywhere, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    anywhere[order] = same[:-1] | same[1:]
    earlier[order] = same[:-1]
    return anywhere, earlier


def text_statistics(texts: pa.Array, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counts of ``_COUNTS``, the character-class and the common-word histogram of every text."""
    common = _common_word_hashes()
    order = np.argsort(common)
    counts, chars, words = [], [], []
    for first, end, data, offsets in byte_slices(texts):
        n = end - first
        row_seed = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
        starts, ends, word_row = word_bounds(data, offsets, NOT_SPACE)
        sums = running_sums(data)
        n_words = np.diff(word_row)
        row_of_byte = np.repeat(np.arange(n), np.diff(offsets))
        kinds = _CHAR_CLASS[data]
        chars.append(np.bincount(row_of_byte * (_CONTINUATION + 1) + kinds, minlength=n * (_CONTINUATION + 1))
                     .reshape(n, -1)[:, :_CONTINUATION])
        word_chars = _per_row(np.flatnonzero(NOT_SPACE[data] & (kinds != _CONTINUATION)), offsets)
        n_symbols = _per_row(np.flatnonzero(_SYMBOLS[data]), offsets)

        breaks = np.flatnonzero(data == 10)
        line_starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks[breaks + 1 < len(data)] + 1]))
        line_ends = np.append(line_starts[1:], len(data))
        line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_ends[:0]
        with_word = np.diff(np.searchsorted(starts, np.append(line_starts, len(data)))) > 0
        line_starts, line_ends = line_starts[with_word], line_ends[with_word]
        line_row = np.searchsorted(offsets, line_starts, side="right") - 1
        _, earlier = _repeats(substring_hashes(sums, line_starts, line_ends) ^ row_seed[line_row])
        n_dup_lines = np.bincount(line_row[earlier], minlength=n)

        word_of_row = np.repeat(np.arange(n), n_words)
        windows = shingle_hashes(substring_hashes(sums, starts, ends), window_words)
        whole = np.flatnonzero(word_of_row[:len(windows)] == word_of_row[window_words - 1:]) if len(windows) else np.empty(0, int)
        anywhere, _ = _repeats(windows[whole] ^ row_seed[word_of_row[whole]])
        cover = np.zeros(len(starts) + window_words + 1, dtype=np.int64)
        np.add.at(cover, whole[anywhere], 1)
        np.add.at(cover, whole[anywhere] + window_words, -1)
        n_repeat = np.bincount(word_of_row[np.cumsum(cover)[:len(starts)] > 0], minlength=n)
        counts.append(np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat], axis=1))

        letter_starts, letter_ends, letter_row = word_bounds(data, offsets, _LETTERS)
        hashes = substring_hashes(running_sums(LOWER[data]), letter_starts, letter_ends)
        at = np.minimum(np.searchsorted(common[order], hashes), len(common) - 1)
        column = np.where(common[order][at] == hashes, order[at], len(common))
        row = np.repeat(np.arange(n), np.diff(letter_row))
        words.append(np.bincount(row * (len(common) + 1) + column, minlength=n * (len(common) + 1)).reshape(n, -1))
    if not counts:
        return np.zeros((0, 5), int), np.zeros((0, _CONTINUATION), int), np.zeros((0, len(common) + 1), int)
    return np.concatenate(counts), np.concatenate(chars), np.concatenate(words)


def _shares(histograms: np.ndarray) -> np.ndarray:
    return histograms / np.maximum(histograms.sum(axis=-1, keepdims=True), 1)


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Square root of the Jensen-Shannon divergence in bits, row by row."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=-1) / 2, 0, 1))


def language_references(documents: DataFrame, config: QualityConfig = QualityConfig(), text: str = "text",
                        lang: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean histograms of each language in ``COMMON_WORDS`` over all its documents of sufficient length.

    Each task sums its own documents first, so the driver gets one short row per language.
    """
    width = _CONTINUATION + len(_WORDS) + 1

    def sums(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            counts, chars, words = text_statistics(batch.column(0), config.window_words)
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            usable = (counts[:, 0] >= config.min_words_compared) & (100 * counts[:, 4] <= config.max_repeat_percent * counts[:, 0])
            rows = np.concatenate([_shares(chars), _shares(words), np.ones((len(langs), 1))], axis=1)
            for name in COMMON_WORDS:
                totals[name] = totals.get(name, 0) + rows[usable & (langs == name)].sum(axis=0)
        for name, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * (width + 1), "place": list(range(width + 1)), "total": total.tolist()})

    totals = documents.select(F.col(text).cast("string"), F.col(lang).cast("string")).mapInArrow(sums, "lang string, place long, total double") \
        .groupBy("lang", "place").agg(F.sum("total").alias("total"))
    by_lang: dict[str, np.ndarray] = {}
    for name, place, total in totals.collect():
        by_lang.setdefault(name, np.zeros(width + 1))[place] = total
    return {name: (x[:_CONTINUATION] / x[-1], x[_CONTINUATION:-1] / x[-1]) for name, x in sorted(by_lang.items()) if x[-1] > 0}


def with_quality(documents: DataFrame, references: dict[str, tuple[np.ndarray, np.ndarray]], config: QualityConfig = QualityConfig(),
                 text: str = "text", out: str = "quality") -> DataFrame:
    """Add the struct ``out`` (see ``QUALITY_TYPE``) to every document; no row is dropped or moved.

    ``char_distance`` and ``word_distance`` belong to the nearest language and are NULL for texts too
    short to compare.
    """
    names = list(references)

    def judge(batch: pa.RecordBatch) -> pa.Array:
        counts, chars, words = text_statistics(batch.column(batch.schema.get_field_index(text)), config.window_words)
        n_words, n_repeat = counts[:, 0], counts[:, 4]
        base_failed = (n_words < config.min_words) | (100 * n_repeat > config.max_repeat_percent * n_words)
        long_enough = (n_words >= config.min_words_compared) & bool(names)
        distances = np.zeros((2, len(names) or 1, len(counts)))
        for i, name in enumerate(names):
            distances[0, i] = jensen_shannon_distance(_shares(chars), references[name][0])
            distances[1, i] = jensen_shannon_distance(_shares(words), references[name][1])
        nearest = distances.sum(axis=0).argmin(axis=0)
        char_distance, word_distance = distances[0][nearest, np.arange(len(counts))], distances[1][nearest, np.arange(len(counts))]
        far = long_enough & ((char_distance > config.max_char_distance) | (char_distance + word_distance > config.max_distance_sum))
        lang = [names[i] if ok else None for i, ok in zip(nearest, long_enough, strict=True)]
        columns = [*[pa.array(counts[:, i], pa.int64()) for i in range(len(_COUNTS))], pa.array(base_failed), pa.array(~base_failed & ~far),
                   pa.array(char_distance, mask=~long_enough), pa.array(word_distance, mask=~long_enough), pa.array(lang, pa.string())]
        return pa.StructArray.from_arrays(columns, names=QUALITY_TYPE.names)

    return append_column(documents, out, QUALITY_TYPE, judge)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document of the table."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = with_quality(documents.select("doc_id", "text"), language_references(documents))
    return judged.select("doc_id", "quality.*")
