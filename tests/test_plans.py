"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from tests.conftest import data_dir
from tidemark.operators import listing
from tidemark.plans import approx, common, listings, mirror, purge
from tidemark.sources.tables import Tables


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark):
    p = plan_of(listings.typed_records(spark, data_dir("sf0.001")))
    scans = [line for line in p.splitlines() if "dir_entries" in line]
    assert scans and all("kind" not in s for s in scans), scans
    pushed = [line for line in p.splitlines() if "PushedFilters" in line and "dir_entries" in line]
    assert pushed and all("EqualTo(is_file,true)" in s and "snapshot_id" in s for s in pushed), pushed


def test_newest_file_keeps_only_the_first_row_of_each_group(spark):
    p = plan_of(listings.latest_per_key(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("job", [listings.typed_records, listings.run_counts,
                                 mirror.mirror_change_plan, listings.latest_per_key])
def test_core_jobs_stay_in_the_jvm(spark, job):
    p = plan_of(job(spark, data_dir("sf0.001")))
    assert "Python" not in p and "ArrowEval" not in p


def test_sync_reads_the_materialised_snapshot_not_the_entries(spark):
    t = Tables(spark, data_dir("sf0.001"))
    src = common.latest_mirror_source(t)
    p = plan_of(mirror.mirror.mirror_sync(t.image_catalog, src.snapshot, scope=src.scope))
    assert "dir_entries" not in p


def test_selected_listings_are_dealt_out_by_their_full_key(spark):
    t = Tables(spark, data_dir("sf0.001"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(common.complete(t))
        snapshot = plan_of(common.snapshot_of(common.entries_of(t, t.markers)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for text, key in ((plan, "name"), (snapshot, "product_id")):
        join = text.index("BroadcastHashJoin")
        assert re.search(rf"hashpartitioning\(snapshot_id#\d+L, {key}#\d+L?,", text[:join])


@pytest.mark.parametrize("job", [listings.run_counts, listings.share_size_trend])
def test_no_task_sorts_a_whole_listing(spark, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above_entries = plan[:plan.index("dir_entries")].splitlines()
    dealt = next(line for line in reversed(above_entries) if "Exchange hashpartitioning" in line)
    assert "_dealt" in dealt


def test_names_are_tested_only_in_chosen_listings(spark):
    t = Tables(spark, data_dir("sf0.001"))
    for source in (common.first_mirror_source, common.latest_mirror_source):
        assert "dir_entries" not in plan_of(source(t).snapshot)
    for job in (listings.top_reject_roots, purge.purge_summary, approx.approx_file_age_quantiles):
        assert "dir_entries" not in plan_of(job(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("job", [listings.run_counts, listings.share_size_trend,
                                 listings.product_presence_span])
def test_tasks_follow_the_number_of_entries(spark, monkeypatch, job):
    entries = Tables(spark, data_dir("sf0.001")).entries.count()
    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", -(-entries // 40))
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert re.search(r"hashpartitioning\(.*, (39|40)\), REPARTITION_BY_NUM", plan)


def test_only_possible_aliases_are_shuffled(spark):
    plan = plan_of(listings.leading_zero_aliases(spark, data_dir("sf0.001")))
    dealt = plan.rindex("REPARTITION_BY_COL")
    assert "StartsWith(name" in plan[dealt:]
