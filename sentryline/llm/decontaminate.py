"""Finding benchmark questions and answers inside training documents.

Texts are normalised to lower-case words with single spaces between them, where
a word is a run of digits, ASCII letters and non-ASCII characters.  Every run of
``window`` consecutive words of a benchmark item is a pattern, and a shorter item
is one pattern as a whole.  One Aho-Corasick automaton over all patterns reads
each normalised document once, whatever their number; matches are turned into
word numbers and into positions in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW = 13
PART_BYTES = 16_000_000  # benchmark text that one automaton holds

# Bytes of UTF-8: capitals to small letters, separators to spaces, all else unchanged.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "words bigint, hits array<struct<first:bigint,stop:bigint,start:bigint,end:bigint>>, items array<string>"


def normalise(text: str) -> str:
    """The text's words, each with a space before and after; one character for each byte of UTF-8."""
    words = text.encode("utf-8", "surrogatepass").translate(_FOLD).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else " "


def build_automaton(items: list[tuple[str | None, str]], window: int) -> ahocorasick.Automaton:
    """An automaton whose matches give (pattern length in characters, its words, the items that hold it)."""
    owners: dict[str, set] = {}
    for item, text in items:
        words = normalise(text).split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(f" {' '.join(words[i:i + window])} ", set()).add(item)
    automaton = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (len(pattern), pattern.count(" ") - 1, ids))
    if not owners:
        automaton.add_word("\0", (0, 0, set()))  # never in a normalised text
    automaton.make_automaton()
    return automaton


def find(automaton: ahocorasick.Automaton, text: str) -> tuple[list[tuple[int, int]], set]:
    """Ranges of word numbers (end exclusive) that patterns cover, and the items found."""
    lengths, items = {}, set()
    for end, (length, words, owners) in automaton.iter(text):
        start = end - length + 1
        lengths[start] = max(lengths.get(start, 0), words)
        items |= owners
    if not lengths:
        return [], items
    # Every word follows a space, so a word's number is that of its space.
    spaces = np.nonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)[0]
    return [(w := int(np.searchsorted(spaces, start)), w + n) for start, n in lengths.items()], items


def locate(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Merged ranges of word numbers, with their positions in the original text."""
    merged: list[list[int]] = []
    for first, stop in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([first, stop])
    words = [m.span() for m in _WORD.finditer(text)] if merged else []
    return [{"first": a, "stop": b, "start": words[a][0], "end": words[b - 1][1]} for a, b in merged]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with what they share with ``benchmark``.

    Adds ``words`` (words of the text), ``hit_words`` (those inside a matching
    window), ``hits`` (merged ranges: numbers of the first word and of the one
    after the last, and the characters from ``start`` up to ``end``) and ``items``
    (ids of the items found, as sorted texts).  Columns of these names are
    replaced.  NULL texts have no words.  Items without words match nothing,
    items with the same id count as one, and one without an id marks words but
    isn't listed.

    The benchmark goes to all tasks in parts of bounded size, each with its own
    automaton; one part holds some 50,000 questions.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")
                             ).where(F.col("text").isNotNull())
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    found = docs.select(*[c for c in docs.columns if c not in ("words", "hit_words", "hits", "items")])
    at = found.columns.index(text_column)
    schema = StructType([*found.schema, *StructType.fromDDL(FOUND)])
    hit_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "stop", "start", "end")]))
    for part in range(parts):
        patterns = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()]

        def scan(batches: Iterator[pa.RecordBatch], patterns: list = patterns, part: int = part
                 ) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(patterns, window)
            for batch in batches:
                words, hits, names = [], [], []
                own = batch.columns[:len(schema) - 3]
                earlier = zip(*(c.to_pylist() for c in batch.columns[-2:])) if part else repeat(((), ()))
                for text, (old_hits, old_names) in zip(own[at].to_pylist(), earlier):
                    plain = normalise(text or "")
                    ranges, owners = find(automaton, plain)
                    words.append(plain.count(" ") - 1)
                    hits.append(locate(text or "", [*ranges, *((h["first"], h["stop"]) for h in old_hits)]))
                    names.append(sorted({*old_names, *(o for o in owners if o is not None)}))
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(words, pa.int64()), pa.array(hits, hit_type),
                     pa.array(names, pa.list_(pa.string()))], names=schema.names)

        found = found.mapInArrow(scan, schema)
    return found.withColumn("hit_words", F.aggregate(
        "hits", F.lit(0).cast("bigint"), lambda n, h: n + h["stop"] - h["first"]))


def is_contaminated() -> Column:
    """Whether benchmark items make up at least a twentieth of a text's words, by the result of ``find_benchmark``."""
    return (F.col("hit_words") > 0) & (F.col("hit_words") * 20 >= F.col("words"))
