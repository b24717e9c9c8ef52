"""License scan by diagonal voting, in DataFrame functions only.

Every run of three words in a document is hashed and joined to the positions where the known license texts hold
the same three words. A copy of a license shows up as many matches with the same offset between document and
template: the offset is the diagonal, and each match on it is a vote. Inserted or missing words move a copy to a
neighbouring diagonal, so neighbours that lie close are merged into one span. Spans with enough votes are then
checked word by word against the template.

Short phrases that name a license must stand word for word; longer texts may differ in some words.

Edge cases: NULL or empty text has no words, no labels and score 0; repeated rows get equal results; a
document may carry any number of licenses, each with all its places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import bound, read_table

GRAM_WORDS = 3
#: Diagonals at most this far apart belong to one copy.
DIAGONAL_GAP = 4
#: Share of a template's words that a span must hold.
MIN_COVERAGE = 0.75

#: Phrases that name a license, as words, and their labels.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening sentences and notices of common licenses and their labels.
LICENSE_TEXTS = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def license_words(text: Column) -> Column:
    """Words of small letters, digits and characters beyond ASCII."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _gram_hashes(words: Column) -> Column:
    """Hashes of all runs of ``GRAM_WORDS`` words, in order."""
    def runs(hashed: Column) -> Column:
        last = F.size(hashed) - GRAM_WORDS
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(GRAM_WORDS)]))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(i, label, exact, text) for i, (label, exact, text) in enumerate(
        [*[(label, True, phrase) for phrase, label in LICENSE_PHRASES.items()], *[(label, False, text) for label, text in LICENSE_TEXTS]])]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, template_text string") \
        .select("template", "label", "exact", license_words(F.col("template_text")).alias("template_words"))


def license_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document row with ``n_words`` and ``spans``: label, exact, first word, number of words and score of each license.

    Columns: ``doc_id``, ``n_words``, ``spans`` (empty where no license was found).
    """
    spark = documents.sparkSession
    # Equal rows share a key, so repeated ids cannot mix the votes of different texts.
    keyed = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("_key"), F.col(text).alias("_text"))
    templates = _templates(spark)
    # A few hundred rows, fixed by the lists above.
    positions = F.broadcast(templates.select("template", F.posexplode(_gram_hashes(F.col("template_words"))).alias("template_at", "gram")))
    grams = keyed.select("_key", F.posexplode(_gram_hashes(license_words(F.col("_text")))).alias("at", "gram"))
    votes = grams.join(positions, "gram").groupBy("_key", "template", (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.countDistinct("template_at").alias("votes"), F.min("at").alias("low"), F.max("at").alias("high"))

    sizes = F.broadcast(templates)
    votes = votes.join(sizes, "template").withColumn("n_template", F.size("template_words"))
    by_diagonal = Window.partitionBy("_key", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DIAGONAL_GAP, F.lit(True))
    merged = votes.withColumn("_group", F.sum(apart.cast("int")).over(by_diagonal)).groupBy("_key", "template", "_group").agg(
        F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("template_words").alias("template_words"),
        F.sum("votes").alias("votes"), F.min("low").alias("low"), (F.max("high") + GRAM_WORDS).alias("end"))
    grams_of_template = F.size("template_words") - GRAM_WORDS + 1
    # Each changed word breaks up to three grams, so half the votes are enough to go on to the word check.
    likely = merged.where(F.col("votes") >= F.when(F.col("exact"), grams_of_template).otherwise(grams_of_template * 0.5))
    candidates = likely.groupBy("_key").agg(F.collect_list(F.struct("label", "exact", "template_words", "low", "end")).alias("_candidates"))

    joined = keyed.join(candidates, "_key", "left")
    nothing = F.array().cast(candidates.schema["_candidates"].dataType)

    def result(words: Column) -> Column:
        found = F.transform(F.coalesce(F.col("_candidates"), nothing), lambda c: _checked(words, c))
        valid = F.filter(found, lambda s: F.when(s["exact"], s["score"] == 1).otherwise(s["score"] >= MIN_COVERAGE))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.array_sort(valid).alias("spans"))

    return joined.select("doc_id", bound(license_words(F.col("_text")), result).alias("_result")).select("doc_id", "_result.*")


def _checked(words: Column, candidate: Column) -> Column:
    """A span with the share of the template's words that it really holds; a phrase must stand word for word."""
    span = F.slice(words, candidate["low"] + 1, candidate["end"] - candidate["low"])
    template = candidate["template_words"]
    share = F.size(F.array_intersect(template, span)) / F.size(F.array_distinct(template))
    score = F.when(candidate["exact"], (span == template).cast("double")).otherwise(share)
    return F.struct(candidate["low"].cast("long").alias("first_word"), candidate["label"].alias("label"), candidate["exact"].alias("exact"),
                    F.size(span).cast("long").alias("n_words"), score.alias("score"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in each document."""
    spans = license_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    places = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(places, lambda s: s["first_word"])
    labels = lambda s: F.array_join(F.array_sort(F.array_distinct(F.transform(s, lambda x: x["label"]))), ",")
    return spans.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(places).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
