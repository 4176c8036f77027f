"""Licence notices found through a positional index of rare words, with DataFrame functions only.

Every notice in ``NOTICES`` is a list of words. How many documents hold each of these words is counted over
the whole corpus; the two rarest words of a notice are its anchors. Only documents with an anchor, or with
the last word of a plain phrase, are looked at word by word. Where an anchor stands in a document, the
notice's other words are compared at their places relative to it. A notice is found when ``share`` of its
words match and its key phrase stands in the text.

The work is one row at a time: no joins, and nothing grows with the number of copies of a file. Null and
empty texts have no words and no labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import written

#: Label and words of the plain phrases.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Label, wording and key phrase of common notices.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     "lesser general public license"),
    ("lgpl", "under the terms of the gnu library general public license as published by the free software foundation",
     "library general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation",
     "affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mpl", "the contents of this file are subject to the mozilla public license version 1 1", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use"),
    ("bsd", "use of this source code is governed by a bsd style license that can be found in the license file", "bsd style license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but letters and digits separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR + "+"), "")


def anchors(docs: DataFrame) -> list[list[tuple[str, int]]]:
    """For each notice its two words that the fewest documents hold, with their places."""
    vocabulary = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    present = F.array_intersect(F.split(F.lower("text"), SEPARATOR + "+"), F.array(*[F.lit(w) for w in vocabulary]))
    rows = docs.select(F.explode(present).alias("word")).groupBy("word").count().collect()  # within the vocabulary
    frequency = {r["word"]: r["count"] for r in rows}
    return [sorted(((w, i) for i, w in enumerate(notice.split()) if w.isalpha()), key=lambda x: (frequency.get(x[0], 0), x[1]))[:2]
            for _, notice, _ in NOTICES]


def _starts(words: Column, phrase: str) -> Column:
    """The places in ``words`` where the phrase's words stand one after another."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        match = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            match &= F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return match

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)


def _named(starts: Column, label: str) -> Column:
    return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("start")))


def _shifted(places: Column, by: int) -> Column:
    return F.transform(places, lambda i: i - by)


def _coverage(words: Column, notice: str, places: list[tuple[str, int]]) -> Column:
    """The largest share of the notice's words that stand at their place relative to an anchor."""
    parts = notice.split()

    def matched(start: Column) -> Column:
        return sum((F.coalesce((F.get(words, start + k) == part).cast("int"), F.lit(0)) for k, part in enumerate(parts)),
                   F.lit(0)) / len(parts)

    starts = F.concat(*[_shifted(_starts(words, word), at) for word, at in places])
    return F.coalesce(F.array_max(F.transform(starts, matched)), F.lit(0.0))


def license_labels(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """(doc_id, n_words, phrases, notices) for every row of ``docs`` (doc_id, text).

    ``phrases`` has (label, start) for each place of a plain phrase, ``notices`` has (label, coverage)
    for each notice found.
    """
    places = anchors(docs)
    marks = sorted({w for own in places for w, _ in own} | {phrase.split()[-1] for _, phrase in PHRASES})
    lowered = F.translate("text", CAPITALS, SMALL)
    marked = F.coalesce(F.col("text").rlike(f"(?i)(?:^|{SEPARATOR})(?:{'|'.join(marks)})(?:$|{SEPARATOR})"), F.lit(False))
    # Written, so that the words are split once and not again for every use below.
    split = written(docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
                                F.when(marked, words_of(lowered)).alias("words")), "words")
    words = F.col("words")
    phrases = F.concat(*[_named(_starts(words, phrase), label) for label, phrase in PHRASES])
    joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    notices = F.array(*[F.struct(F.lit(label).alias("label"), F.when(
        joined.contains(f" {key} "), _coverage(words, notice, own)).otherwise(0.0).alias("coverage"))
        for (label, notice, key), own in zip(NOTICES, places)])
    usable = F.size("words") > 0
    none = F.array().cast("array<struct<label: string, start: long>>")
    found = F.filter(notices, lambda x: x["coverage"] >= share)
    return split.select("doc_id", "n_words", F.when(usable, phrases).otherwise(none).alias("phrases"),
                        F.when(usable, found).otherwise(F.array().cast("array<struct<label: string, coverage: double>>"))
                        .alias("notices"))
