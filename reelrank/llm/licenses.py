"""Licence scan through a positional index of rare words.

Of every licence phrase and notice only the rarest words are indexed, with their positions.
A document's words are looked up there; each hit says where the notice would have to begin,
and the notice counts if its key phrase stands at the right distance and enough of its
indexed words agree on the same beginning.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import materialize
from reelrank.sources.tables import read_table

# Phrases that alone assign a label: every place where their words stand in a row counts.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Opening words of common licence notices: label, notice, and the phrase that must be whole.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
INDEXED_WORDS = 3
LEAST_AGREEING = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates() -> list[dict]:
    """Every phrase and notice with its key phrase, and its rarest words with their positions.

    A phrase has one indexed word, so that each of its places is found exactly once.
    """
    texts = [(label, text, text, True) for label, text in PHRASES] + [(*notice, False) for notice in NOTICES]
    spread = Counter(word for _, text, _, _ in texts for word in set(text.split()))
    templates = []
    for label, text, key, is_phrase in texts:
        words = text.split()
        once = [i for i, word in enumerate(words) if words.count(word) == 1]
        rarest = sorted(once, key=lambda i: (spread[words[i]], -len(words[i]), i))[: 1 if is_phrase else INDEXED_WORDS]
        key_at = next(i for i in range(len(words)) if words[i : i + len(key.split())] == key.split())
        templates.append({"label": label, "is_phrase": is_phrase, "key": key.split(), "key_at": key_at, "indexed": {words[i]: i for i in rarest}})
    return templates


def _found(words: Column, templates: list[dict]) -> Column:
    """Template number and beginning of every indexed word in ``words`` beside which the key phrase is whole."""
    postings: dict[str, list[Column]] = {}
    for number, template in enumerate(templates):
        for word, at in template["indexed"].items():
            fields = {"template": F.lit(number), "at": F.lit(at), "key_at": F.lit(template["key_at"]), "key": F.array(*map(F.lit, template["key"]))}
            postings.setdefault(word, []).append(F.struct(*[value.alias(name) for name, value in fields.items()]))
    index = F.create_map(*[x for word, places in postings.items() for x in (F.lit(word), F.array(*places))])
    numbered = F.transform(words, lambda word, i: F.when(word.isin(*postings), i))
    hits = F.filter(numbered, lambda i: i.isNotNull())

    def begins(i: Column) -> Column:
        whole = lambda p: (i - p["at"] + p["key_at"] >= 0) & (F.slice(words, F.greatest(F.lit(1), i - p["at"] + p["key_at"] + 1), F.size(p["key"])) == p["key"])
        return F.transform(F.filter(F.element_at(index, F.get(words, i)), whole), lambda p: F.struct(p["template"].alias("template"), (i - p["at"]).alias("start")))

    return F.flatten(F.transform(hits, begins))


def license_labels(docs: DataFrame) -> DataFrame:
    """Licence labels of every row of ``docs`` (``doc_id``, ``text``).

    ``n_base`` counts the places of the PHRASES, ``first_word`` and ``last_word`` are the
    outermost ones (null without any), ``score`` is the best share of a notice's indexed words
    that agree.  Null and empty texts have no words and no label; repeated rows are alike.
    """
    templates = _templates()
    words = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))
    split = docs.select("doc_id", words.alias("words"))
    scanned = split.select("doc_id", F.size("words").cast("long").alias("n_words"), _found(F.col("words"), templates).alias("found"))
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))

    facts = F.array(*[F.struct(F.lit(t["label"]).alias("label"), F.lit(t["is_phrase"]).alias("is_phrase"), F.lit(len(t["indexed"])).alias("indexed")) for t in templates])
    places = scanned.select("row", F.explode("found").alias("place")).groupBy("row", "place").agg(F.count("*").alias("agreeing"))
    fact = F.get(facts, F.col("place.template"))
    places = places.select("row", "place.start", fact["label"].alias("label"), fact["is_phrase"].alias("is_phrase"), (F.col("agreeing") / fact["indexed"]).alias("share"))
    base = lambda column: F.when(F.col("is_phrase"), F.col(column))
    named = lambda labels: F.concat_ws(",", F.array_sort(F.collect_set(labels)))
    per_row = places.where(F.col("share") >= LEAST_AGREEING).groupBy(F.col("row").alias("of_row")).agg(
        F.count(base("start")).alias("n_base"),
        F.min(base("start")).cast("long").alias("first_word"),
        F.max(base("start")).cast("long").alias("last_word"),
        named(base("label")).alias("base_labels"),
        named(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    joined = scanned.select("row", "doc_id", "n_words").join(materialize(per_row), F.col("row") == F.col("of_row"), "left")
    return joined.drop("row", "of_row").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every row of ``documents``."""
    return license_labels(read_table(spark, folder, "documents"))
