"""Spark plans joins by expected sizes, so decoding must not make reports look tiny."""

from sentryline import model
from sentryline.functions.codec import decode_reports


def expected_bytes(df):
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def test_decoded_reports_keep_their_size(spark):
    topic = spark.range(100_000).selectExpr(
        "null as key", "cast('{}' as binary) as value", "'t' as topic", "0 as partition", "id as offset",
        "timestamp_seconds(id) as timestamp", "0 as timestamp_type").select(*model.TOPIC_SCHEMA.names)
    reports = decode_reports(topic)
    assert int(expected_bytes(reports)) > int(expected_bytes(topic)) / 4
