"""Topics of several files, messages published and read back, and whole snapshots."""

from compare import diff
from sentryline.plans import history


def same(one, other) -> bool:
    return not diff([tuple(r) for r in one.collect()], [tuple(r) for r in other.collect()])


def test_published_history_is_read_back_whole(spark, sf001):
    reports = spark.read.parquet(f"{sf001}/crime_history.parquet").dropDuplicates(["report_id"])
    back = history.publish_history_reports(spark, sf001).cache()
    assert back.count() == back.select("topic", "partition", "offset").distinct().count() == reports.count()
    same = back.join(reports, back.report_number == reports.report_id).where(
        back.city.eqNullSafe(reports.city) & back.description.eqNullSafe(reports.crime_description)
        & back.weapon.eqNullSafe(reports.weapon_used) & back.original_date.eqNullSafe(reports.date_reported)
        & ~back.is_corrupt & back.source_id.isNotNull() & back.event_time.isNotNull())
    assert same.count() == reports.count()
