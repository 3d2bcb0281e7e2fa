"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A word is a run of anything but a space or the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def cut_words(text: bytes, table: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text``, in lists of about ``size`` bytes, so that a very long text needs little memory.

    ``table`` maps each byte of a word to itself or its lower case, and all others to a space.
    """
    plain, start = text.translate(table), 0
    while start < len(plain):
        end = plain.find(b" ", start + size)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def map_texts(df: DataFrame, kept: str | list[str], text_column: str, added: str,
              compute: Callable[[Iterator[list[str]]], Iterator[dict[str, list]]]) -> DataFrame:
    """One row per input row: the columns ``kept`` and the new columns ``added`` (DDL).

    ``compute`` is called once per task with an iterator over lists of texts
    (NULL read as empty) and yields the new columns for each list.  Lists
    follow the Arrow batches, so a task holds one batch at a time.
    """
    kept = [kept] if isinstance(kept, str) else kept
    rows = df.select(*kept, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text"))
    schema = StructType([*rows.schema[:-1], *StructType.fromDDL(added)])
    types = {f.name: to_arrow_type(f.dataType) for f in schema[len(kept):]}
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def texts() -> Iterator[list[str]]:
            for batch in batches:
                if batch.num_rows:
                    waiting.append(batch.columns[:-1])
                    yield batch.columns[-1].to_pylist()

        for columns in compute(texts()):
            yield pa.RecordBatch.from_arrays(
                [*waiting.pop(0), *(pa.array(columns[n], t) for n, t in types.items())], names=names)

    return rows.mapInArrow(run, schema)


def sample_rows(df: DataFrame, id_column: str, size: int, per: str | None = None) -> DataFrame:
    """A repeatable random sample of about ``size`` rows, or of ``size`` for each value of ``per``.

    A row is taken if a hash of its id, as a fraction, lies below the share wanted.
    So every task picks its own rows; only the counts are gathered, one for each
    value of ``per``.  Inputs of up to ``size`` rows are taken whole.
    """
    fraction = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(id_column)), 11) / float(2 ** 53)
    if per is None:
        return df.where(fraction < size / max(df.count(), 1))
    counts = df.groupBy(per).agg((F.lit(float(size)) / F.count(F.lit(1))).alias("_share"))
    return df.join(F.broadcast(counts), per).where(fraction < F.col("_share")).drop("_share")
