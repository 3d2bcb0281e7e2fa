"""Joining short texts that differ in a few letters, without comparing all with all.

Two texts within ``k`` edits become equal if up to ``k`` letters are deleted from
each.  So texts meet names on what such deletions leave of them, which hardly any
other name shares, even where many begin or end alike.

Long names would leave too many forms.  They are cut into one piece more than edits
are allowed, so at least one piece stands unchanged in every text near enough.
Take the first piece up to which there are fewer edits than pieces: it is unchanged,
piece ``i`` (from 0) has exactly ``i`` edits before it, and the others come after it.
That leaves few places in the text where it can stand.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_FORMS = 1000  # that deletions may leave of one name


def _longest(most: int) -> int:
    """Length up to which names have few enough forms."""
    return max(n for n in range(MOST_FORMS) if sum(comb(n, k) for k in range(most + 1)) <= MOST_FORMS)


def _forms(text: Column, most: int) -> Column:
    """Hashes of what is left of ``text`` after up to ``most`` deletions."""
    forms = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))))))
        forms = F.concat(forms, last)
    return F.array_distinct(F.transform(forms, lambda t: F.xxhash64(t)))


def _piece(i: int, pieces: int, length: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``i`` of a name."""
    start = F.floor(length * i / pieces).cast("int")
    return start, F.floor(length * (i + 1) / pieces).cast("int") - start


def _name_keys(name: Column, most: int) -> Column:
    keys = []
    for i in range(most + 1):
        start, size = _piece(i, most + 1, F.length(name))
        keys.append(F.struct(F.length(name).alias("length"), F.lit(i).alias("i"), name.substr(start + 1, size).alias("piece")))
    return F.array(*keys)


def _text_keys(text: Column, most: int) -> Column:
    """Every piece that a name within ``most`` edits could share with the text, for each length of such a name."""
    keys = []
    for i in range(most + 1):
        for shift in range(-i, i + 1):
            for longer in range(shift - (most - i), shift + (most - i) + 1):
                length = F.length(text) - longer
                start, size = _piece(i, most + 1, length)
                start = start + shift
                fits = (length >= 0) & (start >= 0) & (start + size <= F.length(text))
                keys.append(F.when(fits, F.struct(length.alias("length"), F.lit(i).alias("i"),
                                                  text.substr(start + 1, size).alias("piece"))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def possible_pairs(texts: DataFrame, names: DataFrame, most: int) -> DataFrame:
    """Pairs (text, name), with repeats, among which are all within ``most`` edits."""
    texts, names = texts.where("text is not null"), names.where("name is not null")
    longest = _longest(most)
    # Forms are many more than names, which Spark does not expect: it would broadcast them.
    by_form = (texts.where(F.length("text") <= longest + most).select("text", F.explode(_forms(F.col("text"), most)).alias("form"))
               .join(names.where(F.length("name") <= longest).select("name", F.explode(_forms(F.col("name"), most)).alias("form"))
                     .hint("merge"),
                     "form").select("text", "name"))
    by_piece = (texts.where(F.length("text") > longest - most).select("text", F.inline(_text_keys(F.col("text"), most)))
                .join(names.where(F.length("name") > longest).select("name", F.inline(_name_keys(F.col("name"), most))),
                      ["length", "i", "piece"]).select("text", "name"))
    return by_form.union(by_piece)


def near_texts(texts: DataFrame, names: DataFrame, most: int) -> DataFrame:
    """All pairs (text, name, distance) of at most ``most`` inserted, deleted or replaced code points.

    ``texts`` has a column ``text`` and ``names`` a column ``name``, both without
    repeats.  NULLs are near nothing.
    """
    return (possible_pairs(texts, names, most).select("text", "name", F.levenshtein("text", "name").alias("distance"))
            .where(F.col("distance") <= most).distinct())
