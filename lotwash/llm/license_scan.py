"""Find software and content licences in texts, with built-in DataFrame functions only.

Two looks at every text. Plain phrases name a licence outright. Notices are found through
a positional index of rare words: for every notice template the index holds its
highest-IDF words, measured over the texts themselves, and the words of its key phrase.
Occurrences in a text that agree on where the template would have to start support each
other; a notice counts if its whole key phrase and most of its rare words are in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.llm.frames import durable

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices as licences word them: (label, key phrase, notice).
NOTICES = [
    ("gpl-3.0", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
#: Highest-IDF words of each notice that the index holds, and the share of them that must be in place.
RARE_WORDS = 3
SHARE_IN_PLACE = 0.6


def _words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of ASCII letters and digits and of other than ASCII characters."""
    runs = F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.array_remove(runs, "")


def _lower(word: Column) -> Column:
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _places(phrase: str, label: str) -> Column:
    """(at, label) for every place in `words` where the phrase's words stand in a row."""
    words = phrase.split(" ")

    def start(word: Column, i: Column) -> Column:
        found = word == words[0]
        for k, other in enumerate(words[1:], 1):
            found = found & F.coalesce(F.get("words", i + k) == other, F.lit(False))
        return F.when(found, F.struct(i.alias("at"), F.lit(label).alias("label")))

    return F.filter(F.transform("words", start), lambda place: place.isNotNull())


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) per document.

    n_base counts the places of the plain phrases; first_word and last_word are the first
    and last of them, in words from 0, null if there are none. base_labels are the labels
    of these phrases, labels also those of the notices; both are sorted and joined by
    commas. score is the largest share of a notice's indexed words in place, 0.5 for a
    plain phrase alone, and 0 without any. Null and empty texts have no words and no
    labels. Repeated rows are reported each; an empty table gives an empty result; other
    columns are ignored.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    texts = docs.select(F.col(id_column).alias("id"), key.alias("key"), _words(F.coalesce(F.col(text_column), F.lit(""))).alias("words"))

    # Most texts name no licence; only texts with a telling word are looked at word by word.
    telling = F.coalesce(F.col(text_column), F.lit("")).rlike(r"(?i)licen[sc]e|(?<![a-z0-9])cc(?![a-z0-9])|redistribut|hereby granted")
    licensed = durable(docs.where(telling).select(key.alias("key"), F.transform(_words(F.col(text_column)), _lower).alias("words")).dropDuplicates(["key"]))

    base = (licensed.select("key", F.concat(*[_places(phrase, label) for phrase, label in PHRASES.items()]).alias("places"))
            .select("key", F.size("places").cast("bigint").alias("n_base"), F.array_min("places.at").cast("bigint").alias("first_word"),
                    F.array_max("places.at").cast("bigint").alias("last_word"), F.array_distinct("places.label").alias("base")))

    # The templates are constants, so every table below up to the join with texts is tiny.
    rows = [(n, label, at, word, start <= at < start + len(phrase.split()))
            for n, (label, phrase, notice) in enumerate(NOTICES)
            for start in [len(notice[:notice.index(phrase)].split())]
            for at, word in enumerate(notice.split())]
    templates = spark.createDataFrame(rows, "notice int, label string, at int, word string, in_phrase boolean")
    vocabulary = F.array(*[F.lit(w) for w in sorted({r[3] for r in rows})])
    # How rare a word is shows in all documents: among those that name a licence, its words are common.
    seen = (docs.where(F.col(text_column).isNotNull()).select(F.explode(F.array_intersect(_words(_lower(F.col(text_column))), vocabulary)).alias("word"))
            .groupBy("word").count())
    rarity = {r["word"]: r["count"] for r in seen.collect()}
    rare = {(n, at) for n in range(len(NOTICES))
            for _, at in sorted((rarity.get(word, 0), at) for m, _, at, word, _ in rows if m == n)[:RARE_WORDS]}
    index = spark.createDataFrame([r for r in rows if r[4] or (r[0], r[2]) in rare], templates.schema)
    sizes = index.groupBy("notice").agg(F.count("*").alias("indexed"), F.count_if("in_phrase").alias("phrase"))
    notices = (licensed.select("key", F.posexplode("words").alias("place", "word")).join(F.broadcast(index), "word")
               .groupBy("key", "notice", "label", (F.col("place") - F.col("at")).alias("start"))
               .agg(F.count("*").alias("hits"), F.count_if("in_phrase").alias("phrase_hits"))
               .join(F.broadcast(sizes), "notice")
               .where((F.col("phrase_hits") == F.col("phrase")) & (F.col("hits") >= SHARE_IN_PLACE * F.col("indexed")))
               .groupBy("key").agg(F.collect_set("label").alias("found"), F.max(F.col("hits") / F.col("indexed")).alias("share")))

    none = F.array().cast("array<string>")
    named = (base.join(notices, "key", "left")
             .select("key", "n_base", "first_word", "last_word", F.array_join(F.array_sort("base"), ",").alias("base_labels"),
                     F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", none))), ",").alias("labels"),
                     F.coalesce("share", F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score")))
    return (texts.select("id", "key", F.size("words").cast("bigint").alias("n_words")).join(named, "key", "left")
            .select("id", "n_words", F.coalesce("n_base", F.lit(0).cast("bigint")).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
