"""Collapse records landed more than once.

Rows that agree on the record key are byte-identical copies, so any copy may
stand for the record.  Callers project to the columns they need first: the
dedup shuffle then moves only those columns, hash-partitioned on the key,
which has no hot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record key.

    With the default key every column is a function of the record, so a plain
    ``distinct`` (a hash aggregate on the row, with map-side combining) is the
    same as keeping one copy per key and avoids sort-based ``first`` values.
    Pass ``key`` when the projection holds columns that differ among copies.
    """
    if key is None:
        return df.distinct()
    return df.dropDuplicates(key)


def spread_records(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Spread a batch input that arrives in fewer splits than the session's cores.

    A landed topic with one large row group is scanned by one task, which
    would then decode every payload alone.  Such input is hash-partitioned
    on the record key across all cores before decoding.  Copies of a record
    meet in one task, so a later ``distinct_records`` reuses this partitioning
    instead of shuffling again.  Inputs that already arrive in many splits,
    as any large table does, are returned unchanged.
    """
    spark = raw.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() >= cores:
        return raw
    return raw.repartition(cores, *(key or ["topic", "partition", "offset"]))
