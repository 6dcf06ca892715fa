"""License scans by diagonal voting.

Every word pair of every text is hashed and joined to the positions at which license
templates have the same pair. A text that quotes a template gives votes on one diagonal
(word position in the text minus position in the template); words put in or left out move
the votes to a neighbouring one. Votes are summed by diagonal, neighbours are merged to
spans, and a span counts if its votes cover enough of the template.

Short phrases (``PHRASES``) must stand word for word: all their pairs on one diagonal.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowered. NULL and empty
texts have no words and no labels. Repeated rows are scanned on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from corvid.llm.words import BASE, byte_map, hash_words, mix, parts, text_buffer

#: License names that count wherever their words stand together, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Opening passages of common license notices, as published with the licenses.
NOTICES = {
    "all-rights-reserved": "all rights reserved",
    "apache-notice": "licensed under the apache license version 2.0 the license you may not use this file except in "
                     "compliance with the license",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4.0",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2.0",
}
#: Pairs of these words stand in any text and don't vote for a notice.
FUNCTION_WORDS = {"a", "and", "any", "as", "by", "for", "in", "is", "it", "of", "or", "that", "the", "this", "to", "with", "you"}

SHIFT = 3
MIN_COVER = 0.75

WORDS = byte_map(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)
TEXT_END = -1


def pair_hashes(texts: pa.Array) -> pa.ListArray:
    """Hash of the word pair at each position of each text, then TEXT_END at the position
    that is the text's number of words."""
    words, before = hash_words(*text_buffer(texts), WORDS)
    slots = before[1:] + np.arange(len(texts))
    spread = np.zeros(len(words) + len(texts) + 1, np.uint64)
    held = np.ones(len(spread), bool)
    held[slots], held[-1] = False, False
    spread[held] = words
    pairs = mix(spread[:-1] * np.uint64(BASE) + spread[1:]).view(np.int64)
    pairs[slots] = TEXT_END
    offsets = before + np.arange(len(texts) + 1)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pairs))


@F.arrow_udf(ArrayType(LongType()))
def word_pairs(texts: pa.Array) -> pa.Array:
    found = [pair_hashes(part) for part in parts(texts)]
    return pa.concat_arrays(found) if found else pair_hashes(texts)


def template_positions(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """Rows (hash, template, label, exact, position, votes): where templates have which pair,
    and how many pairs of the template vote."""
    rows = [(TEXT_END, None, None, None, 0, 0)]
    for number, (text, label, exact) in enumerate([*((t, name, True) for t, name in phrases.items()),
                                                   *((t, name, False) for name, t in notices.items())]):
        words = text.replace(".", " ").split()
        hashes = pair_hashes(pa.array([text])).to_pylist()[0][:len(words) - 1]
        voting = [i for i in range(len(hashes)) if exact or not {*words[i:i + 2]} <= FUNCTION_WORDS]
        rows += [(hashes[i], number, label, exact, i, len(voting)) for i in voting]
    return rows


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``n_words``; ``n_base``, ``first_word``, ``last_word``
    and ``base_labels`` of the phrases; ``labels`` with those of the notices; ``score``, the
    highest share of a template that was found."""
    templates = docs.sparkSession.createDataFrame(
        template_positions(phrases, notices),
        "hash long, template int, label string, exact boolean, position int, votes int")
    pairs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", word_pairs("text").alias("pairs"))
    found = pairs.select("row", "doc_id", F.posexplode("pairs").alias("at", "hash")).join(
        F.broadcast(templates), "hash")  # as long as the templates' texts
    diagonals = (found.withColumn("diagonal", F.col("at") - F.col("position"))
                 .groupBy("row", "doc_id", "template", "label", "exact", "votes", "diagonal")
                 .agg(F.count("*").alias("n"), F.collect_set("position").alias("places")))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    fresh = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT), F.lit(True))
    spans = (diagonals.withColumn("fresh", fresh.cast("int")).withColumn("span", F.sum("fresh").over(along))
             .groupBy("row", "doc_id", "template", "label", "exact", "votes", "span")
             .agg(F.sum("n").alias("n"), F.min("diagonal").alias("start"), F.flatten(F.collect_list("places")).alias("places")))
    # A span that votes twice for one place of the template covers it once.
    cover = F.size(F.array_distinct("places")) / F.col("votes")
    spans = spans.withColumn("cover", F.least(F.when(F.col("template").isNotNull(), cover), F.lit(1.0)))
    base = F.col("exact") & (F.col("n") == F.col("votes"))
    named = F.when(base | (~F.col("exact") & (F.col("cover") >= MIN_COVER)), F.col("label"))
    text_of = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("start"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        text_of(F.when(base, F.col("label"))).alias("base_labels"), text_of(named).alias("labels"),
        F.coalesce(F.max(F.when(named.isNotNull(), F.col("cover"))), F.lit(0.0)).alias("score")).drop("row")
