"""Near-duplicate lines by an exact set-similarity join, in DataFrame functions only.

A line is the set of its words. Words are ordered from rare to frequent, and two lines of sufficient similarity
must share a word among the first few of that order (the prefix). Lines are joined on prefix words; the lengths of both
lines, the places of the shared word and a 128-bit summary of each set rule out most pairs within the join. Only lines that
are left in a pair are read again, to compare their full sets by Jaccard similarity. A line is removed when an earlier line equals or
resembles it, so each is first compared with one early line that shares a prefix word; two lines that are both settled by that are never joined.

Edge cases: lines with fewer than ``min_words`` different words are removed only when an earlier line has the same words in the same
order, as menus and link texts do; lines without a word, such as blank ones and rules, always stay; NULL and empty texts have no lines to remove; rows that repeat both id and text count as one document; earlier means
smaller id, then earlier in the text, with NULL ids first.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import bound, read_table, written

SIMILARITY_PERCENT = 80
MIN_WORDS = 5
#: Word counts are kept for this many groups of words, whatever the size of the vocabulary.
COUNT_GROUPS = 1 << 18
#: Lines to read again are marked in this many groups of 64 bits, a few megabytes whatever the size of the corpus.
MARK_GROUPS = 1 << 18
#: Prefix words by which a line looks for an early near copy.
ANCHORS = 3


def _words(text: Column) -> Column:
    """The words in small letters; an empty one may stand at either end."""
    return F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _line_words(line: Column) -> Column:
    """Hashes of the distinct words of a line."""
    words = F.transform(_words(line), lambda w: F.xxhash64(w))
    return F.array_distinct(F.array_remove(words, F.xxhash64(F.lit(""))))


def _lines(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line: ``doc_id``, ``row`` (names the document row), ``line`` (number), ``content``."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row"), F.split(F.col(text), "\n").alias("_lines"))
    return rows.select("doc_id", "row", F.posexplode("_lines").alias("line", "content"))


def _group_of(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(COUNT_GROUPS - 1).cast("int")


def _frequency_table(documents: DataFrame, text: str) -> list[int]:
    """For each group of words the logarithm of how often its words occur, from 0 to 127."""
    words = documents.select(F.explode(_words(F.col(text))).alias("word")).select(_group_of(F.xxhash64("word")).alias("g"))
    table = [0] * COUNT_GROUPS
    for group, count in words.groupBy("g").count().collect():  # COUNT_GROUPS rows at most
        table[group] = min(127, int(3 * math.log2(count)))
    return table


def _line_set(content: Column, frequencies: list[int]) -> Column:
    """Hashes of the line's words from rare to frequent: the first byte holds the frequency, the others the hash."""
    # The optimizer turns this into one constant array.
    table = F.split(F.lit(",".join(str(f << 56) for f in frequencies)), ",").cast("array<bigint>")

    def code(h: Column) -> Column:
        return F.get(table, _group_of(h)).bitwiseOR(F.shiftrightunsigned(h, 8))

    return F.sort_array(F.transform(_line_words(content), code))


def _bit(value: Column) -> Column:
    """A long with one bit set, named by the lowest six bits of ``value``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))


def _parities(words: Column, half: int) -> Column:
    """64 bits; each tells whether an odd number of the words falls to it. Every word counts in one of two halves."""
    return F.aggregate(F.filter(words, lambda w: w.bitwiseAND(64) == half * 64), F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(_bit(word)))


def _marked(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``lines`` that are ``wanted`` (both have ``row`` and ``line``) and a few others, found without moving any text."""
    name = F.xxhash64("row", "line")
    group = F.shiftright(name, 6).bitwiseAND(MARK_GROUPS - 1)
    marks = wanted.groupBy(group.alias("_group")).agg(F.bit_or(_bit(name)).alias("_marks"))
    return lines.join(F.broadcast(marks), group == F.col("_group")).where(F.col("_marks").bitwiseAND(_bit(name)) != 0).select(*lines.columns)


def _similar(lines: DataFrame, firsts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``later`` classes of those ``pairs`` whose full sets are similar. Only lines of a pair are read again."""
    asked = pairs.select(F.explode(F.array("later", "earlier")).alias("class")).distinct().join(firsts, "class")
    asked = written(asked.select("class", "first.row", "first.line"), "paired-lines")
    words = _marked(lines.select("row", "line", "content"), asked).join(asked.hint("merge"), ["row", "line"]).dropDuplicates(["row", "line", "class"])
    words = written(words.select("class", _line_words(F.col("content")).alias("words")), "line-words")
    a, b = words.select(F.col("class").alias("later"), F.col("words").alias("a")), words.select(F.col("class").alias("earlier"), F.col("words").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    similar = pairs.join(a, "later").join(b, "earlier").where(common * 100 >= (F.size("a") + F.size("b") - common) * percent)
    return written(similar.select(F.col("later").alias("class")).distinct(), "repeated-lines")


def repeated_lines(documents: DataFrame, percent: int = SIMILARITY_PERCENT, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to remove: ``doc_id``, ``row`` (see ``_lines``) and ``line``."""
    lines = _lines(documents, doc_id, text)
    frequencies = _frequency_table(documents, text)

    def summary(codes: Column) -> Column:
        # Short lines have no prefix, so they are never joined with lines that only resemble them.
        short = F.size(codes) < min_words
        prefix = F.slice(codes, 1, F.when(short, 0).otherwise(F.size(codes) - F.ceil(F.size(codes) * percent / 100).cast("int") + 1))
        in_order = F.xxhash64(F.lit("in order"), F.array_remove(_words(F.col("content")), ""))
        # 32 bits of each prefix word are enough to find candidates.
        return F.struct(F.when(short, in_order).otherwise(F.xxhash64(codes)).alias("item"), F.size(codes).alias("size"), _parities(codes, 0).alias("parities"),
                        _parities(codes, 1).alias("more_parities"), F.transform(prefix, lambda c: F.hash(c)).alias("prefix"))

    sets = lines.select("doc_id", "row", "line", bound(_line_set(F.col("content"), frequencies), summary).alias("s"))
    # Taken apart and filtered only on reading: before, each use of a field would make Spark compute the set again.
    sets = written(sets, "line-sets").select("doc_id", "row", "line", "s.*").where("size > 0")
    # Equal sets are one row from here on, however often the line occurs.
    first = F.min(F.struct("doc_id", "row", "line")).alias("first")
    classes = sets.groupBy("item", "size", "parities", "more_parities", "prefix").agg(first)
    # Numbers in a row take less room in the join than hashes.
    classes = written(classes.withColumn("class", F.monotonically_increasing_id()), "line-classes")
    firsts = classes.select("class", "first")

    def may_resemble(x: Callable[[str], Column], y: Callable[[str], Column]) -> Column:
        """Holds for all similar lines: their sizes are alike, and each differing bit takes at least one word that only one of them has."""
        differing = F.bit_count(x("parities").bitwiseXOR(y("parities"))) + F.bit_count(x("more_parities").bitwiseXOR(y("more_parities")))
        return (F.least(x("size"), y("size")) * 100 >= F.greatest(x("size"), y("size")) * percent) & (differing * (100 + percent) <= (x("size") + y("size")) * (100 - percent))

    # Many near copies of one line would form pairs by the square of their number. So each line is first compared with the earliest one that
    # shares one of a few prefix words; hashes pick the same words in most copies.
    anchors = classes.select("class", "size", "parities", "more_parities", "first", F.explode(F.slice(F.array_sort("prefix"), 1, ANCHORS)).alias("word"))
    earliest = F.first(F.struct("class", "size", "parities", "more_parities")).over(Window.partitionBy("word").orderBy("first"))
    near = anchors.withColumn("earliest", earliest).where((F.col("class") != F.col("earliest.class")) & may_resemble(F.col, lambda c: F.col(f"earliest.{c}")))
    near = written(near.groupBy(F.col("class").alias("later")).agg(F.min("earliest.class").alias("earlier")), "near-lines")
    settled = _similar(lines, firsts, near, percent)

    # All other lines are compared with every line that may resemble them. One bit for each class tells which are settled.
    marks = written(settled.groupBy(F.shiftright("class", 6).alias("_group")).agg(F.bit_or(_bit(F.col("class"))).alias("_marks")), "settled-lines")
    is_open = F.coalesce(F.col("_marks").bitwiseAND(_bit(F.col("class"))) == 0, F.lit(True))
    judged = classes.join(marks, F.shiftright("class", 6) == F.col("_group"), "left").withColumn("open", is_open)
    # Postings are kept narrow: they are by far the most rows of this join.
    postings = judged.select("class", "open", "size", "parities", "more_parities", F.posexplode("prefix").alias("place", "word"))
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    # Holds for the first word that two similar lines share.
    enough_left = F.least(x("size") - x("place"), y("size") - y("place")) * (100 + percent) >= (x("size") + y("size")) * percent
    shared = postings.alias("x").join(postings.alias("y"), (x("word") == y("word")) & (x("class") < y("class")) & (x("open") | y("open")) & enough_left & may_resemble(x, y))
    likely = written(shared.select(x("class").alias("class"), y("class").alias("other")).distinct(), "line-pairs").alias("p")
    likely = likely.join(firsts.alias("x"), F.col("p.class") == x("class")).join(firsts.alias("y"), F.col("p.other") == y("class"))
    swapped = x("first") > y("first")
    pairs = likely.select(F.when(swapped, x("class")).otherwise(y("class")).alias("later"), F.when(swapped, y("class")).otherwise(x("class")).alias("earlier"))
    pairs = written(pairs.join(settled.withColumnRenamed("class", "later"), "later", "left_anti"), "open-pairs")
    repeats = settled.unionByName(_similar(lines, firsts, pairs, percent))

    judged = classes.select("class", "item", "first").join(repeats.withColumn("_similar", F.lit(True)), "class", "left").drop("class")
    is_first = (F.col("row") == F.col("first.row")) & (F.col("line") == F.col("first.line"))
    return sets.select("doc_id", "row", "line", "item").join(judged, "item").where(F.col("_similar").isNotNull() | ~is_first).select("doc_id", "row", "line").distinct()


def without_repeated_lines(documents: DataFrame, percent: int = SIMILARITY_PERCENT, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated lines; all columns and rows stay, a text may become empty."""
    removed = repeated_lines(documents, percent, min_words, doc_id, text).groupBy(F.col("row").alias("_row")).agg(F.collect_set("line").alias("_removed"))
    joined = documents.withColumn("_row", F.xxhash64(F.col(doc_id), F.col(text))).join(removed.hint("merge"), "_row", "left")
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, at: ~F.array_contains("_removed", at))
    return joined.withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))).select(*documents.columns)


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the numbers of the lines that repeat an earlier line."""
    documents = read_table(spark, data_dir, "documents")
    removed = repeated_lines(documents).groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("removed_lines"))
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return rows.join(removed, "row", "left").select("doc_id", F.when(F.col("n_lines") < 0, 0).otherwise(F.col("n_lines")).cast("long").alias("n_lines"),
                                                    F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"), "removed_lines")
