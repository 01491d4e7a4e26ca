"""Results do not depend on the session time zone (all times are wall-clock TIMESTAMP_NTZ)."""

from collections import Counter
from datetime import datetime

import pytest

from tests.conftest import data_dir
from tidemark.functions import localtime
from tidemark.plans import history, listings, mirror, schedule

JOBS = [schedule.operating_window, schedule.local_time, schedule.runs_in_window_per_day,
        mirror.mirror_sync_whole_seconds, mirror.stale_images, listings.future_mtime_files,
        history.daily_change_volume]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_any_session_zone(spark, job):
    base = data_dir("sf0.001")
    utc = Counter(tuple(r) for r in job(spark, base).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = Counter(tuple(r) for r in job(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_hour_that_the_session_zone_skips(spark):
    """New York has no 02:30 on 2026-03-08; São Paulo has."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        runs = spark.createDataFrame([(datetime(2026, 3, 8, 5, 30, 0, 500000),)],
                                     "run_ts timestamp_ntz")
        row = localtime.with_local_time(localtime.with_operating_window(runs)).select(
            "local_text", "wait_seconds", mirror.truncate_to_seconds("local_ts").alias("whole")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["local_text"] == "2026-03-08T02:30:00.500000-03:00"
    assert row["wait_seconds"] == 4.5 * 3600 - 0.5
    assert row["whole"] == datetime(2026, 3, 8, 2, 30)
