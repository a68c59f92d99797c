"""Find licence notices and name their licences.

Templates of common notices are indexed by position: each is posted under its rarest
words, by their frequency in the corpus, with their places in it. Where a document has
such a word, the two places say where the notice would start. Where two rare words agree on
a start, the notice counts if it has the template's key phrase and enough of its other words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import plain_words

# Phrases that name a licence by themselves, and its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, key phrase and words of short notices, in the form of plain words.
TEMPLATES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-2.0", "general public license version 2", "licensed under the gnu general public license version 2"),
    ("gpl-3.0", "general public license version 3", "licensed under the gnu general public license version 3"),
    ("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    ("mpl-2.0", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "free and unencumbered software",
     "this is free and unencumbered software released into the public domain"),
]

# Headings and short forms that name a licence and its version, so that nothing around them
# matters. "gnu" tells the General licence from the Lesser and the Affero one.
NAMES = {
    "mit": ["mit license"],
    "apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license"],
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause"],
    "gpl-2.0": ["gnu general public license version 2", "gnu general public license v2", "gnu gpl version 2", "gplv2"],
    "gpl-3.0": ["gnu general public license version 3", "gnu general public license v3", "gnu gpl version 3", "gplv3"],
    "cc-by-4.0": ["cc by 4 0", "creative commons attribution 4 0"],
    "cc-by-nc-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0"],
    "cc-by-sa-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0"],
    "mpl-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license", "gnu lgpl"],
    "lgpl-2.1": ["lesser general public license version 2 1", "lesser general public license v2 1", "lgplv2 1"],
    "lgpl-3.0": ["lesser general public license version 3", "lesser general public license v3", "lgplv3"],
    "agpl-3.0": ["gnu affero general public license", "gnu agpl", "agplv3"],
    "isc": ["isc license"],
}
TEMPLATES += [(label, name, name) for label, names in NAMES.items() for name in names]

# Identifiers that follow "SPDX-License-Identifier:" in source files. Endings like "-only" or
# "-or-later" do not matter.
SPDX = ["mit", "isc", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0",
        "agpl-3.0", "mpl-2.0", "cc-by-4.0", "cc-by-nc-4.0", "cc-by-sa-4.0", "unlicense"]
for identifier in SPDX:
    line = "spdx license identifier " + identifier.replace("-", " ").replace(".", " ")
    TEMPLATES.append(("bsd" if identifier.startswith("bsd") else identifier, line, line))

RARE_WORDS = 3
AGREEING = 2
LEAST_COVERAGE = 0.75


def notices(spark: SparkSession) -> DataFrame:
    """All templates: notice (number), label, base, words, key words and where they stand."""
    rows = [(label, True, phrase, phrase) for phrase, label in PHRASES.items()] + \
           [(label, False, key, words) for label, key, words in TEMPLATES]
    rows = [(i, label, base, words.split(), key.split(), len(words[:words.index(key)].split()))
            for i, (label, base, key, words) in enumerate(rows)]
    return spark.createDataFrame(rows, "notice int, label string, base boolean, template array<string>, "
                                       "key array<string>, key_at int")


def rare_word_index(templates: DataFrame, texts: DataFrame) -> DataFrame:
    """Post each template under its RARE_WORDS rarest words: notice, word and place."""
    postings = templates.select("notice", F.posexplode("template").alias("place", "word"))
    counts = (texts.select(F.explode_outer("words").alias("word"))
              .join(F.broadcast(postings.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("n")))
    return (postings.join(counts, "word", "left").groupBy("notice")
            .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place"))).alias("rare"))
            .select("notice", F.explode(F.slice("rare", 1, RARE_WORDS)).alias("rare"))
            .select("notice", "rare.word", "rare.place"))


def find_notices(docs: DataFrame) -> DataFrame:
    """Every licence notice: doc_id, n_words and notice (label, base if it is a phrase of
    PHRASES, start (its first word, from 0) and coverage (share of the template's words in
    their places)). A document also has one or more rows without a notice."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(F.col("text")).alias("words"))
    index = stored(rare_word_index(notices(docs.sparkSession), texts), "licence-index")
    longest = max(len(words.split()) for _, _, words in TEMPLATES)
    near = (texts.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
            .join(F.broadcast(index), "word", "left").where("place is not null or at = 0 or at is null")
            .select("doc_id", F.size("words").alias("n_words"), "notice", (F.col("at") - F.col("place")).alias("start"),
                    F.expr(f"slice(words, greatest(at - place, 0) + 1, {longest})").alias("context"))
            .groupBy("doc_id", "n_words", "notice", "start", "context").agg(F.count("*").alias("agreeing")))
    # The grouped rows are few. Templates are compared only now: a lambda above would keep
    # Spark from fusing the join with the explode, and copy all words for each of them.
    same = F.expr("size(filter(zip_with(template, context, (x, y) -> x <=> y and x is not null), s -> s))")
    return (near.join(F.broadcast(notices(docs.sparkSession)), "notice", "left")
            .withColumn("coverage", same / F.size("template"))
            .withColumn("held", (F.col("start") >= 0) & (F.col("agreeing") >= F.least(F.lit(AGREEING), F.size("template")))
                        & F.expr("slice(context, key_at + 1, size(key)) = key")
                        & (F.col("coverage") >= LEAST_COVERAGE))
            .select("doc_id", "n_words", F.when(F.col("held"), F.struct("label", "base", "start", "coverage")).alias("notice")))


def licence_report(docs: DataFrame) -> DataFrame:
    """The licences that each document names.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per doc_id:
    n_words, n_base (places where a phrase of PHRASES stands), first_word and last_word
    (their smallest and largest start, else null), base_labels and labels (distinct,
    sorted, joined by commas) and score (the best coverage, 0 without any notice). Null and
    empty texts have no words. Rows that share a doc_id, or have none, count as one
    document."""
    base = F.col("notice.base")
    labels = lambda kept: F.concat_ws(",", F.sort_array(F.collect_set(F.when(kept, F.col("notice.label")))))
    return (find_notices(docs).groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("notice.start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("notice.start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.lit(True)).alias("labels"),
        F.coalesce(F.max("notice.coverage"), F.lit(0.0)).alias("score")))
