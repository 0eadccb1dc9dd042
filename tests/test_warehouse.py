from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from opslens.operators.lookup import answered
from opslens.plans import caches, tickets
from opslens.plans.warehouse import SyncInputs, TicketWarehouse, full_sync_job, incremental_sync_job
from opslens.schemas import TICKET_EXPORT_SCHEMA, TICKET_FIELDS
from opslens.sources.tables import OpsTables
from tests.conftest import sf_dir


def _inputs(spark, root, seed=True):
    t = OpsTables(spark, root)
    team = t.list_file("users.txt").select(F.col("line").alias("member"))
    return SyncInputs(
        export=t.ticket_export, change_items=t.change_items, report_rows=t.report_feedback,
        pages=answered(t.fetched_pages, "ticket"), team=team, seed_cache=t.text_cache if seed else None,
    )


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small():
    return sf_dir("sf0.001")


def test_full_sync_matches_jobs_and_repeats_as_a_no_op(spark, small, tmp_path):
    wh = TicketWarehouse(spark, str(tmp_path / "wh"), "full")
    first = wh.sync(_inputs(spark, small), 0)
    assert _bag(first["tickets"]) == _bag(tickets.current_tickets_job(spark, small))
    assert _bag(first["change_links"].drop("modified_at")) == _bag(tickets.change_links_full_job(spark, small))
    res = first["text_cache"].where("kind = 'resolution'").select("ticket_id", "text", "resolved_on")
    assert _bag(res) == _bag(caches.resolution_refresh_job(spark, small))
    desc_added = first["text_cache"].where("kind = 'description'").select("ticket_id", "text").subtract(
        OpsTables(spark, small).text_cache.where("kind = 'description'").select("ticket_id", "text"))
    assert _bag(desc_added) == _bag(caches.description_fill_job(spark, small).subtract(
        OpsTables(spark, small).text_cache.where("kind = 'description'").select("ticket_id", "text")))
    texts = _bag(first["text_cache"].drop("seq"))
    second = wh.sync(_inputs(spark, small, seed=False), 1)
    assert _bag(second["tickets"]) == _bag(first["tickets"])
    assert _bag(second["text_cache"].drop("seq")) == texts
    assert caches.description_worklist(
        tickets.team_scope(second["tickets"], _inputs(spark, small).team, "Ops-Core"), second["text_cache"]
    ).join(caches.ticket_descriptions(_inputs(spark, small).pages).where("description IS NOT NULL"),
           "ticket_id").count() == 0


def test_incremental_sync_inserts_nothing_the_second_time(spark, small, tmp_path):
    wh = TicketWarehouse(spark, str(tmp_path / "wh"), "incremental")
    first = wh.sync(_inputs(spark, small), 0)
    assert _bag(first["tickets"]) == _bag(tickets.first_landed_tickets_job(spark, small))
    second = wh.sync(_inputs(spark, small, seed=False), 1)
    assert second["tickets"].count() == first["tickets"].count()
    assert second["change_links"].count() == first["change_links"].count()
    assert second["text_cache"].count() == first["text_cache"].count()


def test_restarting_a_version_rewrites_the_same_state(spark, small, tmp_path):
    wh = TicketWarehouse(spark, str(tmp_path / "wh"), "full")
    a = _bag(wh.sync(_inputs(spark, small), 0)["tickets"])
    b = _bag(wh.sync(_inputs(spark, small), 0)["tickets"])
    assert a == b


@pytest.mark.parametrize("job,single_step", [(full_sync_job, tickets.current_tickets_job),
                                             (incremental_sync_job, tickets.first_landed_tickets_job)])
def test_sync_jobs_store_every_table_and_repeat_without_change(spark, small, tmp_path, job, single_step):
    folder = str(tmp_path / "wh")
    wanted = _bag(single_step(spark, small))
    assert _bag(job(spark, small, folder)) == wanted
    wh = TicketWarehouse(spark, folder, "full" if job is full_sync_job else "incremental")
    tables = [wh.lines, wh.repeated, wh.rejects, wh.tickets, wh.text_cache, wh.links]
    before = [_bag(t.read().drop("seq")) for t in tables]
    assert before[0] and before[2] and before[4] and before[5]
    assert _bag(job(spark, small, folder)) == wanted
    assert [_bag(t.read().drop("seq")) for t in tables] == before
    assert wh.links.next_version() == 2


DAY = datetime(2026, 3, 1)
ITEM = "item_id long, list_id string, is_current int, ticket_ref double, status string, title string, modified_at timestamp_ntz"


def _made_up_inputs(spark, wh, rows, items=(), cache=()):
    """Inputs with tickets of one team member, made up for the test."""
    export = []
    for line_no, ticket_id, resolved_on in rows:
        fields = {f: "x" for f in TICKET_FIELDS} | {"ticket_id": ticket_id, "resolved_on": resolved_on, "owner": "ann"}
        export.append(("a.csv", line_no, DAY, DAY, *[fields[f] for f in TICKET_FIELDS]))
    page = '<td id="fld_description">d</td></tr><td id="fld_resolution">fixed</td></tr>'
    return SyncInputs(
        export=spark.createDataFrame(export, TICKET_EXPORT_SCHEMA),
        change_items=spark.createDataFrame(
            [(i, wh.site.change_list_id, 1, ref, "s", "t", at) for i, ref, at in items], ITEM),
        report_rows=spark.createDataFrame(
            [], "report_file string, row_no int, ticket_id string, satisfaction string, comment string"),
        pages=spark.createDataFrame([("1", page)], "lookup_key string, body string"),
        team=spark.createDataFrame([("ann",)], "member string"),
        seed_cache=spark.createDataFrame(
            list(cache), "seq long, kind string, ticket_id long, text string, resolved_on timestamp_ntz"),
    )


def test_a_newly_resolved_ticket_gets_one_more_text_in_three_runs(spark, tmp_path):
    wh = TicketWarehouse(spark, str(tmp_path / "wh"), "incremental")
    inputs = _made_up_inputs(spark, wh, [(2, "1", "2026-02-02 10:00:00")],
                             cache=[(1, "resolution", 1, "older", datetime(2026, 1, 1))])
    for version in range(3):
        cache = wh.sync(inputs, version)["text_cache"].where("kind = 'resolution'")
        assert sorted((r.text, r.resolved_on) for r in cache.collect()) == [
            ("fixed", datetime(2026, 2, 2, 10)), ("older", datetime(2026, 1, 1))]


def test_incremental_links_are_those_of_the_first_day(spark, tmp_path):
    wh = TicketWarehouse(spark, str(tmp_path / "wh"), "incremental")
    items = [(7, 1.0, datetime(2026, 1, 1, 8)), (8, 1.0, datetime(2026, 1, 1, 9)), (9, 1.0, datetime(2026, 1, 2, 8))]
    inputs = _made_up_inputs(spark, wh, [(2, "1", "--")], items)
    for version in range(2):
        assert sorted(r.change_id for r in wh.sync(inputs, version)["change_links"].collect()) == [7, 8]


def test_tables_can_become_empty_and_repeated_ids_are_set_aside(spark, tmp_path):
    wh = TicketWarehouse(spark, str(tmp_path / "wh"), "full")
    first = wh.sync(_made_up_inputs(spark, wh, [(1, "TicketId", "x"), (2, "1", "--"), (3, "1", "--")],
                                    [(7, 1.0, DAY)]), 0)
    assert first["rejects"].count() == 1 and first["change_links"].count() == 1
    assert [tuple(r) for r in first["repeated_lines"].collect()] == [("a.csv", 2, 1)]
    wh.sync(_made_up_inputs(spark, wh, [(2, "1", "--")]), 1)
    # Links are replaced; what was set aside when the file was loaded stays on record.
    assert [t.read().count() for t in (wh.links, wh.tickets, wh.rejects, wh.repeated)] == [0, 1, 1, 1]


def _export_file(spark, folder, name, exported_at, status):
    """One export file in a table stored by file, with a ticket made up for the test."""
    fields = {f: "x" for f in TICKET_FIELDS} | {"ticket_id": "1", "status": status}
    line = (name, 2, exported_at, exported_at, *[fields[f] for f in TICKET_FIELDS])
    spark.createDataFrame([line], TICKET_EXPORT_SCHEMA).write.mode("append").partitionBy("source_file").parquet(folder)


def test_a_run_reads_only_files_that_are_new(spark, tmp_path):
    wh, folder = TicketWarehouse(spark, str(tmp_path / "wh"), "full"), tmp_path / "exports"
    inputs = _made_up_inputs(spark, wh, [])

    def sync(version):
        inputs.export = spark.read.schema(TICKET_EXPORT_SCHEMA).parquet(str(folder))
        return [(r.status, r.exported_at) for r in wh.sync(inputs, version)["tickets"].collect()]

    _export_file(spark, str(folder), "b.csv", datetime(2026, 3, 2), "Open")
    assert sync(0) == [("Open", datetime(2026, 3, 2))]
    # The loaded file's lines are made unreadable (its Parquet footer stays), so that reading them again would fail the run.
    for part in folder.glob("source_file=b.csv/*.parquet"):
        content = part.read_bytes()
        footer = int.from_bytes(content[-8:-4], "little") + 8
        part.write_bytes(content[:4] + bytes(len(content) - footer - 4) + content[-footer:])
        part.with_name(f".{part.name}.crc").unlink()
    _export_file(spark, str(folder), "a.csv", datetime(2026, 3, 1), "Late")
    assert sync(1) == [("Open", datetime(2026, 3, 2))]
    _export_file(spark, str(folder), "c.csv", datetime(2026, 3, 2), "Closed")
    for _ in range(2):  # a stopped run is run again
        assert sync(2) == [("Closed", datetime(2026, 3, 2))]
    assert wh.lines.read().count() == 3
    assert sync(3) == [("Closed", datetime(2026, 3, 2))]
