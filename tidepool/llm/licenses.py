"""Licence notices in texts, found by a positional index of their rarest words.

Each licence text has an index of its words' places.  Of the words that a
document shares with it, the rarest in all documents say where in the document
the licence text would start; a start that they agree on is checked against
the key phrase and the rest of the licence text.  All of it is built-in
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices (label, text, key phrase that must stand in its place).
NOTICES = [
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]
_LEAST_SHARE = 0.7
_ANCHORS = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that are neither digits nor letters, once letters are in lower case.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text: ASCII letters in lower case, digits and all other characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _strings(words) -> Column:
    return F.array(*map(F.lit, words))


def _document_counts(words: DataFrame) -> dict[str, int]:
    """In how many documents each word of the licence texts occurs."""
    known = sorted({word for text in [*PHRASES, *(text for _, text, _ in NOTICES)] for word in text.split()})
    found = words.select(F.explode(F.array_intersect("words", _strings(known))).alias("word")).groupBy("word").count()
    return dict.fromkeys(known, 0) | {row.word: row["count"] for row in found.collect()}


def _anchors(text: str, counts: dict[str, int]) -> dict[str, int]:
    """The rarest words that occur once in a licence text, and their places."""
    words = text.split()
    single = sorted((word for word in words if words.count(word) == 1), key=lambda word: (counts[word], word))
    return {word: words.index(word) for word in single[:_ANCHORS]}


def _starts(anchors: dict[str, int]) -> Column:
    """Where all anchors agree that their text starts."""
    def starts(word: str, place: int) -> Column:
        return F.transform(F.filter("hits", lambda hit: hit["word"] == word), lambda hit: hit["at"] - place)

    return F.filter(reduce(F.array_intersect, (starts(*anchor) for anchor in anchors.items())), lambda start: start >= 0)


def _stands_at(phrase: str, start: Column) -> Column:
    words = phrase.split()
    return F.slice("words", start + 1, len(words)) == _strings(words)


def _share(text: str, start: Column) -> Column:
    """The share of a text's words that stand in their places."""
    words = text.split()
    return sum((F.coalesce(F.get("words", start + i) == word, F.lit(False)).cast("int") for i, word in enumerate(words)), F.lit(0)) / len(words)


def _phrase_places(phrase: str, counts: dict[str, int]) -> Column:
    exact = F.filter(_starts(_anchors(phrase, counts)), lambda start: _stands_at(phrase, start))
    return F.transform(exact, lambda start: F.struct(start.alias("at"), F.lit(PHRASES[phrase]).alias("label")))


def _notice_shares(label: str, text: str, key: str, counts: dict[str, int]) -> Column:
    place = text.split().index(key.split()[0])
    sure = F.filter(_starts(_anchors(text, counts)), lambda start: _stands_at(key, start + place))
    return F.transform(sure, lambda start: F.struct(_share(text, start).alias("share"), F.lit(label).alias("label")))


def scan_licenses(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Find licence phrases and notices in each whole text.

    Adds, in place of columns with these names: n_words; n_base (places of
    all ``PHRASES``); first_word and last_word (the smallest and largest of
    these places, words counted from 0; null without any); base_labels (their
    labels); labels (with those of the ``NOTICES`` of which at least
    ``_LEAST_SHARE`` of the words stand in place); score (the largest such share, at least a half
    if there is a phrase, else 0).  Labels are distinct, sorted and joined by
    commas.  A null or empty text has no words and no labels.
    """
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = [c for c in documents.columns if c not in added]
    texts = documents.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)), text_words(F.col(f"`{text_column}`")).alias("words"))
    counts = _document_counts(texts.select("words"))
    anchors = sorted({word for text in [*PHRASES, *(text for _, text, _ in NOTICES)] for word in _anchors(text, counts)})

    numbered = F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    hits = F.when(F.arrays_overlap("words", _strings(anchors)), F.filter(numbered, lambda hit: hit["word"].isin(anchors)))
    found = texts.withColumn("hits", hits)

    places = [_phrase_places(phrase, counts) for phrase in PHRASES]
    shares = [_notice_shares(*notice, counts) for notice in NOTICES]
    none_places, none_shares = "array<struct<at: int, label: string>>", "array<struct<share: double, label: string>>"
    found = (found.withColumn("places", F.when(F.col("hits").isNotNull(), F.concat(*places)).otherwise(F.array().cast(none_places)))
                  .withColumn("shares", F.when(F.col("hits").isNotNull(), F.concat(*shares)).otherwise(F.array().cast(none_shares)))
                  .withColumn("shares", F.filter("shares", lambda notice: notice["share"] >= _LEAST_SHARE)))
    base = F.array_distinct(F.col("places.label"))
    best = F.coalesce(F.array_max("shares.share"), F.lit(0.0))
    return found.select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)),
        F.size("words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"), F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("shares.label"))), ",").alias("labels"),
        F.greatest(best, F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"))
