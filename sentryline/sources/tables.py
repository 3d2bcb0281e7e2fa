"""Batch and stream readers over a folder of landed tables.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers always apply the declared schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sentryline import model


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_topic(spark: SparkSession, base_dir: str,
               name: str = "report_messages") -> DataFrame:
    """The landed topic: one row per record read, with the source's columns."""
    return read_table(spark, base_dir, name, model.TOPIC_SCHEMA)


def read_history(spark: SparkSession, base_dir: str,
                 name: str = "crime_history") -> DataFrame:
    return read_table(spark, base_dir, name, model.HISTORY_SCHEMA)


def read_gazetteer(spark: SparkSession, base_dir: str,
                   name: str = "gazetteer") -> DataFrame:
    return read_table(spark, base_dir, name, model.GAZETTEER_SCHEMA)


def read_feed_sources(spark: SparkSession, base_dir: str,
                      name: str = "feed_sources") -> DataFrame:
    return read_table(spark, base_dir, name, model.FEED_SOURCES_SCHEMA)


def read_topic_stream(spark: SparkSession, base_dir: str,
                      name: str = "report_messages",
                      files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic as a file stream with the topic source's columns.

    The table ``<name>.parquet`` may be one file or a folder of files; these are
    picked up in modification order, at most ``files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(model.TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a single file only by a pattern; this one matches just the table's own path.
    return spread_stream(reader.parquet(table_path(base_dir, name)[:-1] + "[t]"))


def spread_stream(stream: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition a landed-file stream on the record key across all cores.

    Landed files often hold one large row group each, which a single task
    would decode.  Copies of a record land in the same task, as the
    streaming dedup that follows expects.
    """
    n = partitions or stream.sparkSession.sparkContext.defaultParallelism
    return stream.repartition(n, *model.RECORD_KEY)


def read_folder_stream(spark: SparkSession, folder: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed topic files (any names) as a stream."""
    reader = spark.readStream.schema(model.TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return spread_stream(reader.parquet(folder))


def kafka_stream(spark: SparkSession, bootstrap_servers: str,
                 topic: str = model.TOPIC,
                 starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The live topic through Spark's Kafka source.

    Yields the same ``key, value, topic, partition, offset, timestamp,
    timestamp_type`` columns as the landed table, so every decoder and job
    accepts either.  Needs the Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka")
              .options(**kafka_options(bootstrap_servers, topic,
                                       starting_offsets,
                                       max_offsets_per_trigger)))
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")


def kafka_options(bootstrap_servers: str, topic: str,
                  starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_first_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The history export at the first path that can be read; an error names all paths if none can."""
    problems = []
    for path in paths:
        try:
            return read_history_csv(spark, path)
        except AnalysisException as error:
            problems.append(f"{path} ({error.getCondition()})")
    raise FileNotFoundError(f"no history export can be read: {', '.join(problems) or 'no path given'}")


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """A history export in its original CSV form, renamed to table columns.

    Columns are found by export name (``Report Number``, ``Date Reported``,
    ...) or by table name (``report_id``, ...); a column the file lacks is
    NULL.  Every column is read as text first so that junk in numeric
    columns does not fail the read; numbers are converted with ``try_cast``.
    """
    from pyspark.sql import functions as F

    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    present = set(raw.columns)
    cols = []
    for export_name, column in model.HISTORY_FIELDS:
        target = model.HISTORY_SCHEMA[column].dataType
        if export_name in present:
            src = F.col(f"`{export_name}`")
        elif column in present:
            src = F.col(f"`{column}`")
        else:
            src = F.lit(None).cast("string")
        if target.simpleString() == "string":
            cols.append(src.alias(column))
        else:
            cols.append(src.try_cast(target).alias(column))
    return raw.select(*cols)
