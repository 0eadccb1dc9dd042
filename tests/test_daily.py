from datetime import date

from opslens.plans import daily, overview, overview_sql, tickets
from opslens.plans.warehouse import TicketWarehouse
from opslens.sources.store import in_buckets
from opslens.sources.tables import OpsTables
from tests.conftest import assert_same, duck_for, sf_dir


def test_daily_reports_match_reference_sql_and_repeat_themselves(spark, tmp_path):
    small = sf_dir("sf0.001")
    for _ in range(2):
        report = daily.daily_ticket_reports_job(spark, small, str(tmp_path))
        assert_same(report, duck_for(small), overview_sql.DAILY_TICKET_REPORTS_SQL)
    for audience in ("exceptions", "team"):
        published = spark.read.parquet(str(tmp_path / "reports" / audience))
        assert published.select("run_date").distinct().collect()[0][0] > date(2026, 1, 1)
        ids = [r.ticket_id for part in sorted((tmp_path / "reports" / audience).glob("*/*.parquet")) for r in spark.read.parquet(str(part)).collect()]
        assert ids == sorted(ids, reverse=True) and len(ids) > 10


def test_stored_tables_join_without_a_shuffle(spark, tmp_path):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).selectExpr("id ticket_id", "id change_id", "'s' change_status", "'d' description", "'r' resolution", "'5' satisfaction", "'c' comment")
        names = {"scope": ["ticket_id"], "links": ["ticket_id", "change_id", "change_status"], "descriptions": ["ticket_id", "description"],
                 "resolutions": ["ticket_id", "resolution"], "feedback": ["ticket_id", "satisfaction", "comment"]}
        stored = {name: in_buckets(rows.select(*columns), "ticket_id", str(tmp_path / name), 4) for name, columns in names.items()}
        details = tickets.ticket_details(**stored)
        plan = details._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 4 and "Exchange" not in plan
        assert details.count() == 1000 and not [t for t in spark.catalog.listTables() if t.name.startswith("buckets_")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_server_overview_matches_reference_sql(spark, root, duck, odd_root):
    assert_same(overview.server_overview_job(spark, root), duck, overview_sql.SERVER_OVERVIEW_SQL)
    assert_same(overview.server_overview_job(spark, odd_root), duck_for(odd_root), overview_sql.SERVER_OVERVIEW_SQL)


def test_first_sync_picks_tickets_from_their_buckets_without_a_shuffle(spark, tmp_path):
    export = OpsTables(spark, sf_dir("sf0.001")).ticket_export
    warehouse = TicketWarehouse(spark, str(tmp_path))
    for _ in range(2):  # a run that was stopped lands the same version again
        landed = warehouse._land(export.unionByName(export), 0)
    picked = warehouse._next_tickets(landed, warehouse.tickets.read(before=0))
    assert "Exchange" not in picked._jdf.queryExecution().executedPlan().toString()
    assert picked.count() == tickets.current_tickets(export).count()
    assert landed.count() == warehouse.lines.read().count() == tickets.land_ticket_exports(export).count()


def test_reports_store_only_the_ticket_columns_they_use(spark, tmp_path):
    rows = spark.range(3).selectExpr("id ticket_id", "'o' owner", "'g' assigned_group", "'c' city", "'description' kind", "'t' text", "current_timestamp() resolved_on")
    synced = dict.fromkeys(["tickets", "change_links", "feedback", "text_cache"], rows)
    stored = daily.tables_by_ticket(synced, str(tmp_path), 2)
    assert stored["scope"].columns == ["ticket_id", "owner", "assigned_group", "resolved_on"]
