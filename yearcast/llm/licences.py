"""Finding licence notices with a trained paragraph classifier.

Sparse logistic regression over hashed word n-grams assigns each paragraph to
a licence family or to ``unknown``.  It learns the families from the notices
below, with words left out at random, and ``unknown`` from a bounded sample of
the documents' own paragraphs.  The probability from which a family counts is
calibrated so that few sampled unknown paragraphs reach it.  A comparison with
the family's notices then confirms each prediction.  A text with words inserted
into the notice, or with another version than the family's, belongs to a
relative: it is reported as ``unknown``.

That comparison also chooses what is classified at all: more text never has
fewer of a notice's word pairs, so a document that has too few of every notice
holds none in any of its lines.  Notices may be wrapped: neighbouring lines are
read together, up to a blank line or the length of the longest notice.

Everything runs as DataFrame and ML operations in the JVM.
"""

from __future__ import annotations

import json
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices of licence families.
NOTICES = (
    ("AGPL", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Released under the BSD License."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-ND", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-SA", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-SA", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-ND", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
UNKNOWN = "unknown"
TEMPLATES = "array<struct<family: string, pairs: array<string>, around: array<array<string>>, version: array<string>>>"
TERM_BUCKETS = 1 << 14
LINE_END = "\n"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and dots within numbers."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _with_pairs(rows: DataFrame) -> DataFrame:
    """Rows with ``words`` get their ``pairs``: neighbouring words, space-joined."""
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(rows)


def _with_terms(rows: DataFrame) -> DataFrame:
    """Rows with ``words`` and ``pairs`` get both as hashed ``terms``."""
    both = rows.withColumn("grams", F.concat("words", "pairs"))
    return HashingTF(numFeatures=TERM_BUCKETS, binary=True, inputCol="grams", outputCol="terms").transform(both).drop("grams")


def _blocks(texts: DataFrame, longest: int) -> DataFrame:
    """Each line by itself and with the lines after it: row, doc_id, paragraph, lines, notice, words.

    A block ends before a line without words, and with the line that a notice
    of ``longest`` words from the first line on can reach.
    """
    read = F.transform(F.split("text", LINE_END), lambda x: F.struct(x.alias("line"), words_of(x).alias("words")))
    ahead = F.transform("read", lambda _, i: F.slice("read", i + 1, F.lit(longest)))
    starts = texts.select("row", "doc_id", read.alias("read")).select("row", "doc_id", F.posexplode(ahead).alias("paragraph", "ahead"))

    def reached(n: Column) -> Column:
        between = F.aggregate(F.slice("ahead", F.lit(2), F.greatest(n - 2, F.lit(0))), F.lit(0), lambda total, x: total + F.size(x["words"]))
        return F.forall(F.slice("ahead", F.lit(1), n), lambda x: x["words"][0] != "") & (between < longest - 1)

    first = F.slice("ahead", F.lit(1), F.col("lines"))
    return starts.select("*", F.explode(F.filter(F.sequence(F.lit(1), F.size("ahead")), reached)).alias("lines")).select(
        "row",
        "doc_id",
        "paragraph",
        "lines",
        F.array_join(F.transform(first, lambda x: x["line"]), LINE_END).alias("notice"),
        F.flatten(F.transform(first, lambda x: x["words"])).alias("words"),
    )


def _without_overlaps(found: DataFrame) -> DataFrame:
    """The best of the blocks that show the same notice: single lines first, then the closest and shortest.

    Blocks show the same notice if they share a line and are of one family, or
    if one lies within the other.
    """
    order = [(F.col("lines") > 1).alias("joined"), (-F.col("overlap")).alias("distance"), "lines", "paragraph"]
    hits = found.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct(*order, "family", "probability", "overlap", "notice"))).alias("hits"))

    def same(a: Column, b: Column) -> Column:
        a_first, b_first = a["paragraph"], b["paragraph"]
        a_end, b_end = a_first + a["lines"], b_first + b["lines"]
        within = ((a_first <= b_first) & (b_end <= a_end)) | ((b_first <= a_first) & (a_end <= b_end))
        return within | ((a["family"] == b["family"]) & (a_first < b_end) & (b_first < a_end))

    def add(kept: Column, hit: Column) -> Column:
        return F.when(F.exists(kept, lambda x: same(x, hit)), kept).otherwise(F.concat(kept, F.array(hit)))

    best = F.aggregate("hits", F.filter("hits", lambda _: F.lit(False)), add)
    return hits.select("doc_id", F.explode(best).alias("hit")).select("doc_id", *[f"hit.{c}" for c in ("paragraph", "family", "probability", "overlap", "notice")])


def _template(family: str, pairs: list[str]) -> dict:
    """What to look for in a text: the notice's word pairs, the pairs around each word, and the family's version.

    A relative has other words in place of one of the notice's, or between two
    of them.  Version numbers may differ, unless the family is named for one.
    """
    around = [(a, b, f"{a.split()[0]} {b.split()[1]}") for a, b in zip(pairs, pairs[1:]) if not a.split()[1].isdigit()]
    version = re.search(r"(\d+)\.(\d+)$", family)
    return {"family": family, "pairs": sorted(set(pairs)), "around": around, "version": [" ".join(version.groups())] if version else []}


def find_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    variants: int = 40,
    unknown_rows: int = 20_000,
    false_share: float = 1e-3,
    overlap: float = 0.6,
) -> DataFrame:
    """One row per licence notice: doc_id, paragraph (from 0), family, probability, overlap, notice.

    Paragraphs are what line feeds separate; of a notice wrapped over several,
    ``paragraph`` is the first and ``notice`` has them all.  ``overlap`` is the
    share of the word pairs of the family's closest notice that the text has,
    and must reach the given value.  ``unknown_rows`` bounds the sample from
    which ``unknown`` is learned, ``false_share`` is the share of it that may
    reach the calibrated probability.  Null and empty texts have no notices;
    repeated rows and rows without an id are searched like any other.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame(list(NOTICES), "family string, notice string").withColumn("words", words_of(F.col("notice")))
    kept = F.filter("words", lambda w: F.pmod(F.xxhash64(w, "variant"), F.lit(10)) > F.pmod("variant", F.lit(4)))
    known = notices.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(variants - 1)))).select("family", F.when(F.col("variant") == 0, F.col("words")).otherwise(kept).alias("words"))
    pairs = _with_pairs(notices).select("family", "pairs").collect()
    longest = 1 + max(len(r["pairs"]) for r in pairs)
    templates = F.from_json(F.lit(json.dumps([_template(r["family"], r["pairs"]) for r in pairs])), TEMPLATES)

    def share(has: Column, template: Column) -> Column:
        return F.size(F.array_intersect(has, template["pairs"])) / F.size(template["pairs"])

    def shares(has: Column) -> Column:
        """Largest share of a notice's word pairs among those given."""
        return F.array_max(F.transform(templates, lambda t: share(has, t)))

    def closest(has: Column, apart: Column, family: Column) -> Column:
        """The family's closest notice: the share of its pairs, and whether the text is that notice and no relative."""

        def compared(t: Column) -> Column:
            inserted = F.arrays_overlap(F.array_except(t["pairs"], has), apart)
            replaced = F.exists(t["around"], lambda x: F.array_contains(apart, x[2]) & ~F.array_contains(has, x[0]) & ~F.array_contains(has, x[1]))
            versioned = F.size(F.array_except(t["version"], has)) == 0
            return F.struct(share(has, t).alias("share"), (~inserted & ~replaced & versioned).alias("own"))

        return F.array_max(F.transform(F.filter(templates, lambda t: t["family"] == family), compared))

    all_pairs = F.array(*map(F.lit, sorted({pair for r in pairs for pair in r["pairs"]})))
    # The lambda's variable holds the few pairs in question, so that they are looked up once.
    fewest = overlap * min(len(set(r["pairs"])) for r in pairs)
    may_match = F.exists(F.array(F.array_intersect("pairs", all_pairs)), lambda has: (F.size(has) >= fewest) & (shares(has) >= overlap))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    near = _with_pairs(texts.withColumn("words", words_of(F.coalesce("text", F.lit(""))))).where(may_match).select("doc_id", "text", F.monotonically_increasing_id().alias("row")).checkpoint()
    blocks = _with_pairs(_blocks(near, longest)).where(may_match)

    # Notices in the sample would teach the wrong class; lines that match one or are mostly part of one are left out.
    # The texts are chosen by their hashes, so that only chosen ones move.
    hashed = texts.select("text", F.xxhash64("text").alias("hash")).where("text is not null")
    last = hashed.select("hash").distinct().orderBy("hash").limit(unknown_rows // 10).agg(F.max("hash")).first()[0]
    sampled = hashed.where(F.col("hash") <= F.lit(last).cast("long")).groupBy("hash").agg(F.first("text").alias("text"))
    unknown = sampled.select(F.explode(F.split("text", LINE_END)).alias("notice")).limit(unknown_rows)
    part = (F.size("pairs") > 0) & (F.size(F.array_intersect("pairs", all_pairs)) >= overlap * F.size("pairs"))
    unknown = _with_pairs(unknown.withColumn("words", words_of(F.col("notice")))).where(~may_match & ~part)
    families = sorted({family for family, _ in NOTICES}) + [UNKNOWN]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    rows = _with_terms(_with_pairs(known).unionByName(unknown.select(F.lit(UNKNOWN).alias("family"), "words", "pairs"))).select(number.alias("label"), "terms").checkpoint()
    model = LogisticRegression(featuresCol="terms", maxIter=40, regParam=1e-3, elasticNetParam=0.5, family="multinomial").fit(rows)

    def scored(df: DataFrame) -> DataFrame:
        chances = F.slice("chances", 1, len(families) - 1)
        best = F.array_max(chances)
        return (
            model.transform(df)
            .withColumn("chances", vector_to_array("probability"))
            .withColumn("family", F.element_at(F.array(*map(F.lit, families)), F.array_position(chances, best).cast("int")))
            .withColumn("probability", best)
        )

    cut = scored(rows.where(F.col("label") == len(families) - 1)).approxQuantile("probability", [1 - false_share], 1e-4)
    least = max([0.2, *cut])
    found = scored(_with_terms(blocks)).where(F.col("probability") >= least)
    gaps = [f"transform(sequence(0, size(words) - {n} - 1), i -> concat(get(words, i), ' ', get(words, i + {n})))" for n in (2, 3)]
    apart = F.when(F.size("words") > 3, F.expr(f"concat({gaps[0]}, {gaps[1]})")).otherwise(F.array().cast("array<string>"))
    compared = found.withColumn("apart", apart).withColumn("match", closest(F.col("pairs"), F.col("apart"), F.col("family")))
    confirmed = compared.withColumn("overlap", F.col("match.share")).where(F.col("overlap") >= overlap)
    return _without_overlaps(confirmed.withColumn("family", F.when(F.col("match.own"), F.col("family")).otherwise(UNKNOWN)))
