"""Licence notices in text, found by voting on diagonals.

All rolling pairs of words are joined with the places where the templates
have them. A template that stands in a text votes for one diagonal, the
difference between the two places; votes on neighbouring diagonals are merged,
so a word more or less doesn't hide a notice. A span counts by the share of the
template's word pairs that stand in it in the template's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a licence; each must stand there in full.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual sentences of licence notices, in words of letters and digits.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}

#: Share of a notice's word pairs that a span must hold.
COVERED = 0.7
#: Diagonals that one span may reach over: words put in or left out between
#: its ends. Short notices may have fewer, one for every ``PAIRS_FOR_DRIFT``.
DRIFT = 3
PAIRS_FOR_DRIFT = 5

#: Everything that is no letter or digit; A-Z are lowered later.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of letters and digits, as they are written; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _templates(spark: SparkSession) -> DataFrame:
    """One row for each word pair of each template: its pair and place."""
    rows = [
        (number, label, exact, " ".join(words[place : place + 2]), place, len(words) - 1)
        for number, (text, label, exact) in enumerate(
            [*((t, x, True) for t, x in PHRASES.items()), *((t, x, False) for t, x in NOTICES.items())]
        )
        for words in [text.split()]
        for place in range(len(words) - 1)
    ]
    schema = "template int, label string, exact boolean, pair string, place int, pairs int"
    return spark.createDataFrame(rows, schema)


def _pairs_in_order(found: Column) -> Column:
    """How many (place, at) can be read in rising order of both."""
    by_place = F.array_sort(F.transform(found, lambda m: F.struct(m["place"], (-m["at"]).alias("before"))))

    # the least end of a chain of each length so far
    def extended(ends: Column, match: Column) -> Column:
        at = -match["before"]
        shorter = F.filter(ends, lambda end: end < at)
        return F.concat(shorter, F.array(at), F.slice(ends, F.size(shorter) + 2, F.size(ends)))

    return F.aggregate(by_place, F.array().cast("array<int>"), extended, F.size)


def license_spans(documents: DataFrame) -> DataFrame:
    """Places of licence phrases and notices, one row each.

    ``documents`` needs ``doc_id`` and ``text``. Returns ``doc_id``,
    ``label``, ``exact`` (a phrase of ``PHRASES``, complete), ``start`` (its
    first word, counted from 0) and ``covered`` (share of the template's word
    pairs found in order). Rows that share a doc_id count as one document.
    """
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    pairs = F.zip_with("words", F.expr("slice(words, 2, size(words))"), lambda a, b: F.concat_ws(" ", a, b))
    pairs = words.select("doc_id", F.posexplode(pairs).alias("at", "written"))
    # lower() also maps a few characters beyond ASCII to a-z, hence the check
    hits = pairs.join(F.broadcast(_templates(documents.sparkSession)), F.lower("written") == F.col("pair")).where(
        F.translate("written", _CAPITALS, _CAPITALS.lower()) == F.col("pair")
    )
    drift = F.when(F.col("exact"), 0).otherwise(F.least(F.lit(DRIFT), F.floor(F.col("pairs") / PAIRS_FOR_DRIFT)))
    diagonals = hits.groupBy(
        "doc_id", "template", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("start")
    ).agg(F.collect_set(F.struct("place", "at")).alias("found"))
    by_start = Window.partitionBy("doc_id", "template").orderBy("start")
    near = F.flatten(F.collect_list("found").over(by_start.rangeBetween(0, DRIFT)))
    least = F.when(F.col("exact"), 1.0).otherwise(COVERED)
    spans = (
        diagonals.withColumn("near", near)
        .withColumn("drift", drift)
        .withColumn("near", F.filter("near", lambda m: m["at"] - m["place"] - F.col("start") <= F.col("drift")))
        .where(F.size("near") >= least * F.col("pairs"))
        .withColumn("covered", _pairs_in_order(F.col("near")) / F.col("pairs"))
        .where(F.col("covered") >= least)
    )
    # one notice is found from several diagonals; the best of them stands for it
    best = F.max(F.struct("covered", (-F.col("start")).alias("before"))).over(by_start.rangeBetween(-DRIFT, DRIFT))
    return (
        spans.withColumn("best_start", -best["before"])
        .where((F.col("drift") == 0) | (F.col("best_start") == F.col("start")))
        .select("doc_id", "label", "exact", "start", "covered")
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence mentions of every document.

    Returns ``doc_id``, ``n_words``, ``n_phrases`` (places of phrases),
    ``first_word`` and ``last_word`` (their least and greatest start, null
    without any), ``phrase_labels``, ``labels`` (notices too; both sorted) and
    ``score``, the best share of a template found, 0 without any.
    """
    phrase = F.when(F.col("exact"), F.col("start").cast("long"))
    found = (
        license_spans(documents)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.count(phrase).alias("n_phrases"),
            F.min(phrase).alias("first_word"),
            F.max(phrase).alias("last_word"),
            F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("phrase_labels"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.max("covered").alias("score"),
        )
    )
    sizes = documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return sizes.join(found, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_phrases", F.lit(0)).alias("n_phrases"),
        "first_word",
        "last_word",
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
