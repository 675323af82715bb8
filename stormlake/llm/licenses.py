"""License phrases and notices in documents, by diagonal voting.

Every pair of neighbouring words is joined to the places where license
templates hold the same pair.  A copy of a template puts its pairs on one
diagonal: the offset between text and template stays the same.  Votes are
counted by diagonal; where words were added or left out, the copy goes on at a
neighbouring diagonal, and those are merged.  A span counts if enough of the
template's pairs stand on it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, functions as F

#: What separates words: every ASCII character that is no letter or digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Longer phrases and openings of license notices, with their labels.
NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl",
}

#: Templates of more pairs than this are found with changes, shorter ones only as they are.
EXACT_PAIRS = 8
#: The share of a longer template's pairs that must stand on neighbouring diagonals.
FOUND_SHARE = 0.6
#: Diagonals at most this many words apart belong together.
NEAR_DIAGONALS = 3

_ROW = "every document's own row"


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: its words, the places of the phrases, and all license labels.

    Columns: the id, ``n_words``, ``n_base`` (places of a phrase), ``first_word``
    and ``last_word`` (least and greatest start of one, or NULL), ``base_labels``,
    ``labels`` (those of notices too; both sorted and comma-joined) and ``score``,
    the greatest share of a template that the text holds.  A-Z are lower-cased.  A
    NULL or empty text has no words and no labels; rows with the same id each have
    a result; other columns of ``docs`` play no part.  Templates have two words or more.
    """
    spark = docs.sparkSession
    templates = [(*item, True) for item in phrases.items()] + [(*item, False) for item in notices.items()]
    places = [(-1, -1, _ROW, "")]
    pairs, labels, is_phrase = [], [], []
    for number, (text, label, phrase) in enumerate(templates):
        words = [w for w in re.split(SEPARATORS, text.lower()) if w]
        places += [(number, at, *pair) for at, pair in enumerate(zip(words, words[1:]))]
        pairs, labels, is_phrase = [*pairs, len(words) - 1], [*labels, label], [*is_phrase, phrase]
    index = spark.createDataFrame(places, "template int, place int, first string, second string") \
        .select("template", "place", _pair(F.col("first"), F.col("second")).alias("pair"))

    # Beyond ASCII, lower() changes letters only into letters, so words stay apart as they were.
    text = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
                       F.array_remove(F.split(F.lower(F.coalesce(f"`{text_col}`", F.lit(""))), SEPARATORS), "").alias("words"))
    hashes = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))), _pair)
    # The first entry matches in every document, so that those without a license are kept.
    entries = F.concat(F.array(_pair(F.lit(_ROW), F.lit(""))), hashes)
    rolled = text.select("row", "id", F.size("words").alias("n_words"), F.posexplode(entries).alias("at", "pair"))
    votes = rolled.join(F.broadcast(index), "pair") \
        .groupBy("row", "id", "n_words", "template", (F.col("at") - 1 - F.col("place")).alias("diagonal")) \
        .agg(F.count(F.lit(1)).alias("votes"))

    def of_template(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("template"))

    votes = votes.withColumns({"pairs": of_template(pairs), "phrase": of_template(is_phrase)})
    exact = (F.col("template") < 0) | (F.col("pairs") <= EXACT_PAIRS)
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = exact | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS, F.lit(True))
    needed = F.when(F.col("template") < 0, 1).when(exact, F.col("pairs")).otherwise(FOUND_SHARE * F.col("pairs"))
    spans = votes.where(F.col("votes") >= F.when(exact, needed).otherwise(2)) \
        .withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along)) \
        .groupBy("row", "id", "n_words", "template", "pairs", "phrase", "span") \
        .agg(F.min("diagonal").alias("diagonal"), F.sum("votes").alias("votes")) \
        .where(F.col("votes") >= needed).withColumn("label", of_template(labels))

    def joined(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    start = F.when(F.col("phrase"), F.col("diagonal"))
    return spans.groupBy("row", "id", "n_words").agg(
        F.count(start).alias("n_base"), F.min(start).cast("long").alias("first_word"), F.max(start).cast("long").alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.coalesce(F.max(F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))), F.lit(0.0)).alias("score")) \
        .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
                "base_labels", "labels", "score")
