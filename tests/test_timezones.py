"""Reports that read timestamps do not depend on the session time zone."""

import pytest

import support as S
from tallyboard.plans import jobs


@pytest.mark.parametrize("name", ["stale_months", "normalize_requests", "late_deals_report",
                                  "feed_repeats_report"])
def test_same_result_in_any_session_time_zone(spark, name):
    tables = S.data_dir("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = S.spark_bag(getattr(jobs, name)(spark, tables).drop("last_built_at"))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        elsewhere = S.spark_bag(getattr(jobs, name)(spark, tables).drop("last_built_at"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert in_utc == elsewhere
