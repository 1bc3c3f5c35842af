"""Results do not depend on how the landed tables are split into files or ordered."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle_compare import TABLES, job, norm, rows_key

ORDER_SENSITIVE = [
    "booking_rows", "driver_profiles", "vehicles", "driver_leaderboard", "busiest_weekday", "busiest_hour",
    "longest_stay", "driver_highlights", "booking_vehicles", "search_drivers", "merge_intervals", "rolling_occupancy",
    "attribute_observations", "observations_on_day", "normalize_pages", "booking_change_log", "sync_changes",
    "latest_snapshots", "earnings_by_period", "driver_stats",
]


@pytest.fixture(scope="module")
def shuffled(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shuffled"))
    for t in TABLES:
        df = spark.read.parquet(os.path.join(sf001, f"{t}.parquet"))
        df.orderBy(F.rand(11)).repartition(5).write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


@pytest.mark.parametrize("name", ORDER_SENSITIVE)
def test_same_result_after_reshuffling_files(spark, sf001, shuffled, name):
    a = sorted((tuple(norm(x) for x in r) for r in job(name)(spark, sf001).collect()), key=rows_key)
    b = sorted((tuple(norm(x) for x in r) for r in job(name)(spark, shuffled).collect()), key=rows_key)
    assert a == b


def test_reports_can_be_rekeyed(spark, sf001):
    from spacetally.plans import bookings

    per_owner = bookings.earnings_totals(spark, sf001).agg(F.sum("total"), F.sum("bookings")).first()
    pooled = bookings.earnings_totals(spark, sf001, by=()).first()
    assert (pooled.total, pooled.bookings) == (per_owner[0], per_owner[1])
    by_listing = bookings.summary(spark, sf001, by=("listing_id",)).agg(F.sum("bookings")).first()[0]
    assert by_listing == bookings.summary(spark, sf001).agg(F.sum("bookings")).first()[0]
    stats = bookings.driver_stats(spark, sf001, by=("listing_id",)).agg(F.sum("earnings")).first()[0]
    assert stats == pooled.total
    periods = bookings.earnings_by_period(spark, sf001, by=()).groupBy("period").agg(F.sum("value").alias("v")).collect()
    assert {r.v for r in periods} == {pooled.total}
    rolling = bookings.rolling_occupancy(spark, sf001, by=())
    assert rolling.columns == ["day", "signal", "w7", "w14", "w30", "w90"]
    assert rolling.filter("w7 < 0 OR w7 > 1").count() == 0 and rolling.count() > 0
    owner_daily = bookings.daily_occupancy(spark, sf001, by=("owner_id",))
    assert owner_daily.filter("minutes > 1440 OR ratio > 1").count() == 0
