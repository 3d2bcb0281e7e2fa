"""Global row numbers and trailing frames over a total order, computed in parallel.

A window with an ORDER BY and no PARTITION BY runs in a single task.  These
operators avoid that:

* ``number_rows`` range-partitions the rows on the order (Spark samples the
  key distribution, so one busy stretch of time is split across tasks),
  sorts within partitions and checkpoints the result to the shared folder,
  which fixes the partition contents and cuts the lineage.  The start of
  every partition is the running total of the partition sizes, a table
  with one row per partition.
* ``trailing_blocks`` cuts the numbered rows into blocks of ``block_rows``
  and copies the last ``width - 1`` rows of each block into the next one, so
  a frame of ``width`` rows ending at any row is complete inside its block.
  Blocks are then independent window partitions of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentryline.session import checkpoint_root


def number_rows(df: DataFrame, order: list[str], name: str = "seq",
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number rows 1, 2, ... in ascending ``order``, which must be unique.

    Returns the numbered rows and the row count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *[F.col(c).asc_nulls_first() for c in order])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
              .checkpoint(eager=True))
    tagged = (ranged.withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    bounds = starts.collect()
    total = int(sum(r["_rows"] for r in bounds))
    # One row per partition: a bounded broadcast.
    start_df = spark.createDataFrame([(r["_part"], int(r["_start"])) for r in bounds],
                                     "_part int, _start bigint")
    numbered = (tagged.join(F.broadcast(start_df), "_part")
                .withColumn(name, F.col("_start") + F.col("_local") + F.lit(1))
                .drop("_part", "_local", "_start"))
    return numbered, total


def trailing_blocks(numbered: DataFrame, seq: str, width: int,
                    block_rows: int) -> DataFrame:
    """Assign rows to blocks for frames of ``width`` rows ending at each row.

    Adds ``_block`` and ``_own`` (false for the copied lead-in rows, which only
    feed the frames of the next block's first rows).  Frames must be
    computed per ``_block`` ordered by ``seq``, keeping ``_own`` rows.
    """
    if block_rows < width:
        raise ValueError("block_rows must be at least the frame width")
    block = F.floor((F.col(seq) - 1) / F.lit(block_rows)).cast("bigint")
    own = numbered.withColumn("_block", block).withColumn("_own", F.lit(True))
    lead_in = (numbered
               .where(((F.col(seq) - 1) % F.lit(block_rows)) >= F.lit(block_rows - (width - 1)))
               .withColumn("_block", block + F.lit(1))
               .withColumn("_own", F.lit(False)))
    return own.unionByName(lead_in)
