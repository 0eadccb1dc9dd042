from datetime import datetime, timedelta

import pytest

from opslens.plans import storage as st
from opslens.plans import storage_sql as sql
from tests.conftest import assert_same, duck_for

# (job, reference SQL, column whose order the job fixes or None)
CASES = {
    "storage_report": (st.storage_report_job, sql.STORAGE_REPORT_SQL, "vm"),
    "critical_system_disks": (st.critical_system_disks_job, sql.CRITICAL_SYSTEM_DISKS_SQL, "vm"),
    "storage_search": (st.storage_search_job, sql.STORAGE_SEARCH_SQL, "vm"),
    "reclaim_targets": (st.reclaim_targets_job, sql.RECLAIM_TARGETS_SQL, None),
    "reclaim_totals_by_owner": (st.reclaim_totals_by_owner_job, sql.RECLAIM_TOTALS_BY_OWNER_SQL, None),
    "saved_filter_sets": (st.saved_filter_sets_job, sql.SAVED_FILTER_SETS_SQL, None),
    "saved_filter_upsert": (st.saved_filter_upsert_job, sql.SAVED_FILTER_UPSERT_SQL, None),
    "saved_filter_delete": (st.saved_filter_delete_job, sql.SAVED_FILTER_DELETE_SQL, None),
    "saved_filter_disks": (st.saved_filter_disks_job, sql.SAVED_FILTER_DISKS_SQL, "vm"),
    "health_report": (st.health_report_job, sql.HEALTH_REPORT_SQL, "name"),
    "health_categories": (st.health_categories_job, sql.HEALTH_CATEGORIES_SQL, "category"),
    "raw_inventory_search": (st.raw_inventory_search_job, sql.RAW_INVENTORY_SEARCH_SQL, None),
    "inventory_snapshot_catalog": (st.snapshot_catalog_job, sql.INVENTORY_SNAPSHOT_CATALOG_SQL, None),
    "disk_free_trend": (st.disk_free_trend_job, sql.DISK_FREE_TREND_SQL, None),
    "health_warning_age": (st.health_warning_age_job, sql.HEALTH_WARNING_AGE_SQL, None),
    "disk_full_forecast": (st.disk_full_forecast_job, sql.DISK_FULL_FORECAST_SQL, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, duck, name):
    job, query, ordered = CASES[name]
    assert_same(job(spark, root), duck, query, ordered_by=ordered)


@pytest.mark.parametrize("name", ["storage_search", "reclaim_totals_by_owner", "saved_filter_delete",
                                  "health_categories", "saved_filter_disks", "disk_free_trend",
                                  "health_warning_age", "disk_full_forecast"])
def test_odd_rows(spark, odd_root, name):
    job, query, ordered = CASES[name]
    assert_same(job(spark, odd_root), duck_for(odd_root), query, ordered_by=ordered)


def _parts(spark, rows):
    t = datetime(2026, 1, 1)
    full = [(t, vm, disk, cap, free, pct, "p", tier, owner, "os") for vm, disk, cap, free, pct, tier, owner in rows]
    return spark.createDataFrame(
        full,
        "snapshot_at timestamp_ntz, vm string, disk string, capacity_mb string, free_mb string, free_pct string, "
        "purpose string, tier string, owner string, os string",
    )


def test_reclaim_boundaries_and_presets(spark):
    parts = _parts(spark, [
        ("a", "C:\\", "40,960", "1", "4", "Prod", "OPS"),
        ("b", "C:\\", "40,960", "1", "10", "Prod", "OPS"),
        ("c", "C:\\", "100", "1", "9", "prod", "OPS"),
        ("d", "D:\\", "100", "1", "n/a", "Prod", "OPS"),
        ("e", "C:\\", "100", "1", "9.5", "Prod", "ops"),
    ])
    targets = {r.vm: (r.target_pct, r.target_mb, r.flagged) for r in st.reclaim_targets(parts).collect()}
    assert targets["a"] == (6.0, 2457.6, True)
    assert targets["b"] == (0.0, 0.0, False)
    assert targets["d"] == (None, None, None)
    low = [r.vm for r in st.storage_report(parts, "lowmedium").collect()]
    high = [r.vm for r in st.storage_report(parts, "high").collect()]
    assert low == ["a", "c"]
    assert high == ["a"]
    assert st.storage_report(parts, "nosuch").count() == 0
    assert st.storage_report(parts, "all").count() == 5


def test_search_terms_are_literal(spark):
    parts = _parts(spark, [("a_1", "C:\\", "1", "1", "1", "Prod", "OPS"), ("ab1", "C:\\", "1", "1", "1", None, "OPS")])
    assert [r.vm for r in st.storage_search(parts, {"vm": "A_"}).collect()] == ["a_1"]
    assert st.storage_search(parts, {"vm": "", "tier": "prod"}).count() == 1
    assert st.storage_search(parts, {"vm": "0"}).count() == 0


def test_upsert_replaces_whole_set(spark):
    sets = spark.createDataFrame([("w", "A"), ("w", "B"), ("x", "C")], "filter_name string, vm string")
    reqs = st.filter_requests(spark, [("w", " b, ,c "), ("n", "d,D"), ("n", "e")])
    got = sorted(tuple(r) for r in st.saved_filter_upsert(sets, reqs).collect())
    assert got == [("n", "E"), ("w", "B"), ("w", "C"), ("x", "C")]
    after = sorted(tuple(r) for r in st.saved_filter_delete(st.saved_filter_upsert(sets, reqs), ["w", "z"]).collect())
    assert after == [("n", "E"), ("x", "C")]


def test_latest_snapshot_pushes_to_scan(spark, root):
    plan = st.storage_report_job(spark, root)._jdf.queryExecution().executedPlan().toString()
    (scan,) = [line for line in plan.split("\n") if "FileScan" in line and "free_pct" in line]
    assert "EqualTo(snapshot_at,ScalarSubquery" in scan.split("PushedFilters:")[1]
    assert not [column for column in ("annotation", "consumed_mb", "host") if f"{column}#" in scan]


def test_display_layout_upper_cases_and_blanks(spark):
    parts = _parts(spark, [("app1", "c:\\", "100", "1", "5", "prod", None)])
    (row,) = st.display_layout(st.storage_report(parts, "all")).collect()
    assert (row.vm, row.disk, row.tier, row.owner, row.free_pct) == ("APP1", "C:\\", "PROD", "", 5.0)


def test_saved_sets_are_stored_and_repeated_requests_change_nothing(spark, root, tmp_path):
    folder = str(tmp_path / "sets")
    first = sorted(tuple(r) for r in st.saved_filter_upsert_job(spark, root, folder=folder).collect())
    assert ("adhoc", "DC000004") in first
    assert sorted(tuple(r) for r in st.saved_filter_upsert_job(spark, root, folder=folder).collect()) == first
    left = st.saved_filter_delete_job(spark, root, folder=folder)
    assert left.where("filter_name = 'finance'").count() == 0
    table = st.saved_filter_table(spark, root, folder)
    names = [r[0] for r in table.read().select("filter_name").distinct().collect()]
    table.write(st.saved_filter_delete(table.read(), names))
    assert st.saved_filter_table(spark, root, folder).read().count() == 0


def test_forecast_of_falling_flat_and_single_points(spark):
    start = datetime(2026, 1, 1)
    rows = [(start + timedelta(days=28 * k), vm, "C", free) for vm, frees in {
        "falls": ["300", "200", "1,00"], "FLAT": ["50", "50", "50"], "grows": ["1", None, "3"], "gone": ["9", "8"],
        "single": [None, None, "5"], "unknown": ["7", "6", "n/a"], "never": [None, "", "n/a"]}.items() for k, free in enumerate(frees)]
    got = st.disk_full_forecast(spark.createDataFrame(rows, "snapshot_at timestamp_ntz, vm string, disk string, free_mb string")).collect()
    found = {r.vm: (r.points, r.free_mb, None if r.mb_per_day is None else round(r.mb_per_day, 9), r.full_in_days and round(r.full_in_days, 6)) for r in got}
    assert found == {
        "FALLS": (3, 100.0, round(-100 / 28, 9), 28.0), "FLAT": (3, 50.0, 0.0, None), "GROWS": (2, 3.0, round(2 / 56, 9), None),
        "SINGLE": (1, 5.0, None, None), "UNKNOWN": (2, None, round(-1 / 28, 9), None), "NEVER": (0, None, None, None)}
