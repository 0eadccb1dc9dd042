"""Plan properties every job keeps: no Python evaluation, no cartesian products or
nested-loop joins, and results that do not depend on the number of partitions."""

import inspect

import pytest
from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from opslens.operators.keyed import number_in_order, pick_per_key
from opslens.plans import accounts, caches, security, service, storage, tickets
from tests.conftest import sf_dir

JOBS = [
    (module.__name__.rsplit(".", 1)[1], name, fn)
    for module in (tickets, caches, security, storage, accounts, service)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == module.__name__
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_has_no_python_or_cartesian_steps(spark, module, name, job):
    plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_reports_do_not_depend_on_partition_count(spark):
    root = sf_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "2000"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in tickets.handoff_lines_job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@settings(max_examples=15, deadline=None)
@given(keys=hs.sets(hs.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=300),
       width=hs.sampled_from([1, 7, 1000, 10**11]), descending=hs.booleans())
def test_numbering_follows_key_order(spark, keys, width, descending):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = sorted((r.row_no, r.k) for r in number_in_order(df, "k", width, descending=descending).collect())
    want = sorted(keys, reverse=descending)
    assert [k for _, k in got] == want
    assert [n for n, _ in got] == list(range(1, len(keys) + 1))


def test_rendering_lines_starts_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("render-lines", "building the plan only")
    try:
        report = spark.range(100).select(F.col("id").alias("ticket_id"))
        lines = tickets.delimited_lines(report, "ticket_id")
        assert not tracker.getJobIdsForGroup("render-lines")
        assert lines.count() == 101
        assert tracker.getJobIdsForGroup("render-lines")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_mail_verdicts_read_the_mails_once(spark):
    plan = security.mail_verdicts_job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "alert_mails" in line for line in plan.splitlines()) == 1


def test_pick_per_key_keeps_the_first_row_of_a_hot_key(spark):
    # One key holds a third of the rows.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v")
    ).repartition(7)
    got = {r.k: r.v for r in pick_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    assert got[0] == 2997
    assert len(got) == 2001


def test_filters_and_columns_reach_the_scans(spark):
    df = tickets.team_scope_job(spark, sf_dir("sf0.001"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "EqualTo(file_name,users.txt)" in plan
    ticket_scan = [line for line in plan.splitlines()
                   if line.startswith("ReadSchema:") and "ticket_id:string" in line]
    # Fields past the 40 that validation needs, and not shown by the scope, are never read.
    assert ticket_scan and all("change_ref" not in line and "vip_user" not in line for line in ticket_scan)
