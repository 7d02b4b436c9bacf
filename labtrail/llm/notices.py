"""Find licence notices in texts by their rarest words and the places these stand at.

Every known notice has a key phrase that must be complete.  It is filed under the
two words of that phrase that the fewest texts of the corpus hold.  A text is
looked up by these words alone: each place of one proposes where the notice would
begin, and the places proposed by both are kept.  There the key phrase is
verified, and the rest of the notice is compared word by word, so a notice with
some words changed is found too.

Everything is built-in column functions on one row per text: no rows are
multiplied and no texts are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_SHARE = 0.6


class Notice(NamedTuple):
    """A licence notice: its label, its usual words and the phrase that it can't do without."""

    label: str
    text: str
    key: str

    def places(self) -> list[tuple[int, str]]:
        """The words of the key phrase and where they stand in the notice."""
        words, key = self.text.split(), self.key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        return list(enumerate(key, start))


#: Short phrases that are reported wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)
#: The opening words of widespread licences, or the sentence that refers to them.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "in source and binary forms"),
    Notice("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("gpl-2.0", "this work is licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "this work is licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Notice("mit", "licensed under the mit license", "mit license"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _texts_holding(texts: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """How many texts hold each word of a key phrase; as many rows as there are such words."""
    known = sorted({word for notice in notices for word in notice.key.split()})
    held = F.array_intersect("words", F.array(*map(F.lit, known)))
    return dict(texts.select(F.explode(held).alias("word")).groupBy("word").count().collect())


def _standing(places: list[tuple[int, str]], start: Column) -> Column:
    """How many of ``places`` hold their word, if the notice begins at ``start``."""
    listed = F.array(*(F.struct(F.lit(place).alias("place"), F.lit(word).alias("word")) for place, word in places))
    return F.size(F.filter(listed, lambda p: F.coalesce(F.get("words", start + p.place) == p.word, F.lit(False))))


def _proposed(place: int, word: str) -> Column:
    """Where a notice would have to begin so that ``word`` stands at ``place`` in it."""
    return F.transform(F.filter("spots", lambda spot: spot.word == word), lambda spot: spot.place - place)


def _share(notice: Notice, begins: str) -> Column:
    """The greatest share of the notice's words that stand in their place."""
    whole = list(enumerate(notice.text.split()))
    return F.coalesce(F.array_max(F.transform(begins, lambda start: _standing(whole, start))) / len(whole), F.lit(0.0))


def _begins(notice: Notice, rare: list[tuple[int, str]]) -> Column:
    """Where ``notice`` begins: both ``rare`` words agree, the key phrase is complete and enough of the rest stands."""
    proposed = [_proposed(place, word) for place, word in rare]
    key, whole = notice.places(), list(enumerate(notice.text.split()))
    return F.filter(
        F.array_intersect(*proposed),
        lambda start: (_standing(key, start) == len(key)) & (_standing(whole, start) >= LEAST_SHARE * len(whole)))


def find_notices(texts: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The licence notices in ``texts`` (doc_id, text), one row per text.

    Words are runs of digits, letters and anything beyond ASCII; the case of A-Z
    doesn't matter.  Returns doc_id, n_words, n_base (places of ``phrases``),
    first_word and last_word (the first and last such place, from 0, or null),
    base_labels (of ``phrases``), labels (of ``notices`` too) and score, the
    greatest share of a found notice's words that stand in their place, 0 if
    there is none.  Null and empty texts have no words.  Repeated rows each give
    their row, an empty table gives none, and other columns are ignored.
    """
    known = phrases + notices
    texts = texts.select("doc_id", _words("text").alias("words"))
    holding = _texts_holding(texts, known)
    rare = [sorted(notice.places(), key=lambda p: (holding.get(p[1], 0), p))[:2] for notice in known]
    sought = sorted({word for places in rare for _, word in places})
    spots = F.when(
        F.arrays_overlap("words", F.array(*map(F.lit, sought))),
        F.array_compact(F.transform("words", lambda word, place: F.when(word.isin(sought), F.struct(place.alias("place"), word.alias("word"))))))
    none = F.array().cast("array<struct<place:int,word:string>>")
    begins = [f"_{i}" for i in range(len(known))]
    found = texts.select("doc_id", "words", F.coalesce(spots, none).alias("spots")).select(
        "doc_id", "words", *(_begins(notice, places).alias(name) for notice, places, name in zip(known, rare, begins, strict=True)))

    def labels(named: tuple[Notice, ...]) -> Column:
        held = [F.when(F.size(name) > 0, F.lit(notice.label)) for notice, name in zip(named, begins, strict=False)]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*held)))), ",")

    places = F.concat(*begins[:len(phrases)])
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(known).alias("labels"), F.greatest(*map(_share, known, begins)).alias("score"))
