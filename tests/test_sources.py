import csv
import os
from datetime import date

from pyspark.sql import functions as F

from opslens.plans import security, storage, tickets
from opslens.schemas import BLOCK_FIELDS, TICKET_FIELDS
from opslens.sources import files


def _write_csv(path, rows, quote_all=True):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL, lineterminator="\r\n")
        w.writerows(rows)


def test_ticket_export_round_trip(spark, tmp_path):
    header = [f.upper() for f in TICKET_FIELDS]
    full = ["x"] * len(TICKET_FIELDS)
    odd = list(full)
    odd[0] = "101"
    odd[21] = 'Title with "quotes", commas\r\nand a second line é'
    odd[2] = "--"
    odd[9] = ""
    short = ["102"] + ["y"] * 38
    path = tmp_path / "incidents_20260105_0600_000.csv"
    _write_csv(path, [header, odd, short])
    landed = files.scan_ticket_export(spark, str(path)).orderBy("line_no").collect()
    assert [r.line_no for r in landed] == [1, 2, 3]
    assert landed[1].title == 'Title with "quotes", commas\nand a second line é'
    assert landed[1].exported_at.isoformat() == "2026-01-05T06:00:00"
    assert landed[2].state is None
    df = files.scan_ticket_export(spark, str(path))
    rejects = {(r.line_no, r.reason) for r in tickets.ticket_export_rejects(df).collect()}
    assert rejects == {(1, "bad_id"), (3, "short")}
    (typed,) = tickets.land_ticket_exports(df).collect()
    assert typed.ticket_id == 101 and typed.customer is None and typed.issue_type is None


def test_block_export_scan_feeds_validation(spark, tmp_path):
    header = BLOCK_FIELDS
    row = ["rule", "01/02/2026 10:00:00", "pc1", "ann", "proc", "C:\\a", "pol", "abc", "pub", "app.exe",
           'says "hi", twice', "High", "win", "7"]
    blank = []
    path = tmp_path / "blocks_20260102.csv"
    _write_csv(path, [header, row, ["r2", "t", "pc", "u", "p", "f", "pol", "", "pub", "b.exe", "", "", "", ""],
                      blank])
    landed = security.land_block_exports(files.scan_block_export(spark, str(path))).orderBy("line_no").collect()
    assert [r.line_no for r in landed] == [2, 3]
    assert landed[0].description == 'says "hi", twice'
    assert landed[1].file_hash is None


def test_text_cache_with_unescaped_quotes(spark, tmp_path):
    path = tmp_path / "descriptions.csv"
    # Cache lines as an old writer left them: inner quotes not doubled (made up for the test).
    path.write_text('"5","He said "reboot" twice"\r\n"6","plain"\r\n"5","second"\r\n', encoding="utf-8")
    rows = files.scan_text_cache(spark, str(path), "description").orderBy("seq").collect()
    assert [(r.ticket_id, r.text) for r in rows] == [(5, 'He said "reboot" twice'), (6, "plain"), (5, "second")]
    first = {r.ticket_id: r.text for r in tickets.first_cached_text(
        files.scan_text_cache(spark, str(path), "description")).collect()}
    assert first == {5: 'He said "reboot" twice', 6: "plain"}
    assert files.scan_text_cache(spark, str(tmp_path / "missing.csv"), "description").count() == 0


def test_list_files_and_saved_sets(spark, tmp_path):
    folder = tmp_path / "filters"
    folder.mkdir()
    (folder / "webfarm.txt").write_text("app01\r\n  web02 \r\n\r\nsql03\n", encoding="utf-8")
    (folder / "db.prod.txt").write_text("SQL09", encoding="utf-8")
    lines = files.scan_saved_filter_files(spark, str(folder))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [("filters/db.prod.txt", 1, "SQL09"), ("filters/webfarm.txt", 1, "app01"),
                   ("filters/webfarm.txt", 2, "  web02 "), ("filters/webfarm.txt", 3, ""),
                   ("filters/webfarm.txt", 4, "sql03")]
    sets = sorted(tuple(r) for r in storage.saved_filter_sets(lines).collect())
    assert sets == [("db", "SQL09"), ("webfarm", "APP01"), ("webfarm", "SQL03"), ("webfarm", "WEB02")]


def test_snapshot_catalog_reads_metadata_only(spark, tmp_path):
    for name in ("vmpartitions.csv", "vmhealth.csv", "desktop.csv"):
        (tmp_path / name).write_text("a,b\n1,2\n")
    os.utime(tmp_path / "vmhealth.csv", (1_700_000_000, 1_700_000_000))
    got = {r.dataset: r.as_of for r in files.scan_snapshot_catalog(spark, str(tmp_path)).collect()}
    assert set(got) == {"vmpartitions", "vmhealth"}
    assert int(got["vmhealth"].timestamp()) == 1_700_000_000


def test_quoted_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("1", 'a "b", c'), ("2", "x\r\ny"), ("3", "")], "ticket_id string, text string")
    files.sink_quoted_csv(df, str(tmp_path / "cache"))
    back = spark.read.schema("ticket_id string, text string").option("multiLine", True).option("escape", '"') \
        .option("nullValue", files.NEVER_NULL).csv(str(tmp_path / "cache"))
    # Line ends inside a quoted field come back as LF, as with every export scan.
    assert sorted(tuple(r) for r in back.collect()) == [("1", 'a "b", c'), ("2", "x\ny"), ("3", "")]


def test_dated_report_replaces_only_its_day(spark, tmp_path):
    root = str(tmp_path / "reports")
    files.sink_dated_report(spark.createDataFrame([("a",)], "v string"), root, "team", "2026-01-01")
    files.sink_dated_report(spark.createDataFrame([("b",)], "v string"), root, "team", "2026-01-02")
    files.sink_dated_report(spark.createDataFrame([("c",)], "v string"), root, "team", "2026-01-02")
    got = sorted((r.v, r.run_date) for r in spark.read.parquet(f"{root}/team").collect())
    assert got == [("a", date(2026, 1, 1)), ("c", date(2026, 1, 2))]


def _joined_parts(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, f), encoding="utf-8", newline="").read() for f in parts), len(parts)


def test_delimited_outputs(spark, tmp_path):
    df = spark.createDataFrame([(2, " b ", None), (1, "", "z"), (0, "a~b", 'say "x"\r\nC:\\')],
                               "ticket_id long, a string, b string")
    files.sink_delimited_report(df.repartition(3), str(tmp_path / "rep"))
    text, parts = _joined_parts(tmp_path / "rep")
    assert parts > 1 and text.startswith("ticket_id~a~b\n") and "\0" not in text
    assert sorted(text.splitlines()[1:]) == ['0~a~b~say "x"  C:\\', "1~~z", "2~ b ~"]
    lines = tickets.delimited_lines(df, "ticket_id", descending=True)
    files.sink_text_lines(lines, str(tmp_path / "lines"), partitions=2)
    text, _ = _joined_parts(tmp_path / "lines")
    assert text.splitlines() == ["ticket_id~a~b", "2~ b ~", "1~~z", '0~a~b~say "x"  C:\\']


def test_written_text_cache_reads_back(spark, tmp_path):
    texts = {1: "ends in a backslash \\", 2: 'says "hi", twice', 3: "two\nlines", 4: 'C:\\"dir"'}
    df = spark.createDataFrame([(str(k), v) for k, v in texts.items()], "ticket_id string, text string")
    files.sink_quoted_csv(df.repartition(2), str(tmp_path / "cache"))
    back = files.scan_text_cache(spark, str(tmp_path / "cache"), "description")
    assert {r.ticket_id: r.text for r in back.collect()} == texts


def test_header_csv_reads_disk_names_and_quotes(spark, tmp_path):
    (tmp_path / "disks.csv").write_text('"Disk","Capacity","Note"\n"C:\\","40,960","the ""old"" one"\n', encoding="utf-8")
    assert [tuple(r) for r in files.scan_header_csv(spark, str(tmp_path), "disks").collect()] == [
        ("C:\\", "40,960", 'the "old" one')]


def test_header_csv_keeps_every_value_as_text(spark, tmp_path):
    (tmp_path / "vmhealth.csv").write_text("Name,Message,Count\napp01,Tools old! build 1,007\n,x,\n",
                                           encoding="utf-8")
    df = files.scan_header_csv(spark, str(tmp_path), "vmhealth")
    assert df.columns == ["Name", "Message", "Count"]
    assert dict(df.dtypes) == {"Name": "string", "Message": "string", "Count": "string"}
    assert [tuple(r) for r in df.collect()] == [("app01", "Tools old! build 1", "007"), (None, "x", None)]
