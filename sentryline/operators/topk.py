"""Newest-n selection that also removes copies, without a full shuffle.

``dense_rank() <= n`` over the arrival order lets Spark insert a partial
window-group limit in every map task, so only about ``n`` rows per task (per
group) cross the network.  Copies of a record share their order values and
therefore their dense rank, so the survivors are exactly the copies of the
``n`` newest distinct records; a final dedup of that small set leaves one row
each, and the dense rank is their rank among distinct records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentryline import model


def newest(df: DataFrame, n: int, order: list[str] | None = None,
           partition_by: list[str] | None = None, rank_col: str = "rank",
           key: list[str] | None = None) -> DataFrame:
    """The ``n`` newest distinct rows by descending ``order`` (per group)."""
    order = order or model.ARRIVAL_ORDER
    # Spark limits groups in the map tasks only up to this rank.
    limit, conf = "spark.sql.optimizer.windowGroupLimitThreshold", df.sparkSession.conf
    if n > int(conf.get(limit)):
        conf.set(limit, n)
    key = key or model.RECORD_KEY
    sort: list[Column] = [F.col(c).desc_nulls_last() for c in order]
    w = Window.orderBy(*sort)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*sort)
    ranked = df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)
    return ranked.dropDuplicates(key).withColumn(rank_col, F.col(rank_col).cast("int"))
