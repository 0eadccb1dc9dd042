"""File sources and sinks: landed CSV exports, caches, list files, reports.

Exports arrive as CSV files. Every scan takes an explicit all-string schema (no
inference, which would both read the data twice and mistype ids), and carries the
file it came from through the hidden ``_metadata`` column. Multi-line CSV files
cannot be split, so a scan's parallelism is the number of files; land them once as
Parquet (the landed tables) and run every job on that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.schemas import BLOCK_CSV_SCHEMA, TICKET_CSV_SCHEMA

TEXT_CACHE_CSV_SCHEMA = T.StructType([T.StructField("ticket_id", T.StringType()), T.StructField("text", T.StringType())])

# A null marker no export contains: a quoted empty field then stays '' while a
# missing trailing field is NULL, which is how validation tells blank from short.
NEVER_NULL = "\u0000"

# Export file names carry the snapshot time: <kind>_<yyyyMMdd>_<HHmm>_<seq>.csv
EXPORT_TIME_PATTERN = r"_([0-9]{8}_[0-9]{4})_"


def _with_line_numbers(df: DataFrame, file_col: str = "source_file", name: str = "line_no") -> DataFrame:
    """Record number within each file, 1 for the first record.

    Unsplittable files are read by one task each, in order, so the generated id
    increases along the file; numbering is a window per file.
    """
    order = Window.partitionBy(file_col).orderBy("_rid")
    return df.withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        name, F.row_number().over(order).cast("int")
    ).drop("_rid")


def scan_ticket_export(spark: SparkSession, paths) -> DataFrame:
    """Fully quoted, positional 47-field export files as landed lines.

    Records may span lines; CRLF inside a field becomes LF. The header stays as
    record 1 (validation quarantines it). ``exported_at`` comes from the file name,
    ``landed_at`` from the file's modification time.
    """
    raw = (
        spark.read.schema(TICKET_CSV_SCHEMA)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NEVER_NULL)
        .option("mode", "PERMISSIVE")
        .csv(paths)
        .select("*", "_metadata.file_name", "_metadata.file_modification_time")
    )
    fields = [F.replace(F.col(f), F.lit("\r\n"), F.lit("\n")).alias(f) for f in TICKET_CSV_SCHEMA.fieldNames()]
    stamped = raw.select(
        F.col("file_name").alias("source_file"),
        F.try_to_timestamp(F.regexp_extract("file_name", EXPORT_TIME_PATTERN, 1),
                           F.lit("yyyyMMdd_HHmm")).alias("exported_at"),
        F.col("file_modification_time").alias("landed_at"),
        *fields,
    )
    numbered = _with_line_numbers(stamped)
    return numbered.select("source_file", "line_no", "exported_at", "landed_at", *TICKET_CSV_SCHEMA.fieldNames())


def scan_block_export(spark: SparkSession, paths) -> DataFrame:
    """Blocked-file export files as landed lines: 14 positional string fields.

    The header is kept as line 1, like the landed table, so the same validation
    applies. A quoted empty field is read as '' and a missing or unquoted empty one
    as NULL; validation then turns '' into NULL.
    """
    raw = (
        spark.read.schema(BLOCK_CSV_SCHEMA)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NEVER_NULL)
        .csv(paths)
        .select("*", F.col("_metadata.file_name").alias("export_file"))
    )
    numbered = _with_line_numbers(raw, "export_file")
    return numbered.select("export_file", "line_no", *BLOCK_CSV_SCHEMA.fieldNames())


def scan_header_csv(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An inventory table whose columns the file's header names; every value a string.

    A backslash is an ordinary character (disks are named ``C:\\``), and quotes inside
    quoted values are doubled.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
    return reader.option("escape", '"').csv(f"{root.rstrip('/')}/{name}.csv")


def scan_text_cache(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """An ``(id, text)`` cache file in the cache table's shape, with its line order.

    Reads what :func:`sink_quoted_csv` writes. Cache writers of old left quotes inside
    text unescaped; such a field is read up to its closing quote. A missing cache reads as empty. ``seq`` increases along
    each file (one task reads a multi-line file, in order), so "first row per
    ticket" keeps its meaning.
    """
    try:
        raw = (
            spark.read.schema(TEXT_CACHE_CSV_SCHEMA)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", NEVER_NULL)
            .option("unescapedQuoteHandling", "STOP_AT_CLOSING_QUOTE")
            .csv(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame(
            [], "seq long, kind string, ticket_id long, text string, resolved_on timestamp_ntz")
    return raw.select(
        F.monotonically_increasing_id().alias("seq"),
        F.lit(kind).alias("kind"),
        F.col("ticket_id").try_cast("long").alias("ticket_id"),
        "text",
        F.lit(None).cast("timestamp_ntz").alias("resolved_on"),
    ).where(F.col("ticket_id").isNotNull())


def scan_list_files(spark: SparkSession, paths) -> DataFrame:
    """Small list files as ``(file_name, line_no, line)``, one row per line.

    Each file is read whole and split on line ends, which gives exact line numbers;
    meant for configuration lists (team, issue types, sources, saved sets), not data.
    A final empty line after the last line end is not a line.
    """
    whole = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value")
    )
    lines = whole.select(
        "file_name", F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")).alias("i", "line")
    )
    return lines.select("file_name", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def scan_saved_filter_files(spark: SparkSession, folder: str) -> DataFrame:
    """Saved server-set files of a folder as list lines named ``filters/<file>``."""
    lines = scan_list_files(spark, f"{folder.rstrip('/')}/*.txt")
    return lines.withColumn("file_name", F.concat(F.lit("filters/"), F.col("file_name")))


def scan_snapshot_catalog(spark: SparkSession, root: str, skip=("desktop",)) -> DataFrame:
    """Each dataset file stem in a landing folder with its newest modification time.

    Only file metadata is read (the ``content`` column is never selected).
    """
    files = spark.read.format("binaryFile").load(root).select("path", "modificationTime")
    stem = F.substring_index(F.substring_index(F.col("path"), "/", -1), ".", 1)
    return (
        files.select(stem.alias("dataset"), "modificationTime")
        .where(~F.col("dataset").isin(*skip))
        .groupBy("dataset")
        .agg(F.max("modificationTime").alias("as_of"))
    )


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """A database table read by ``partitions`` parallel range queries on ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


# ---------------------------------------------------------------------------
# Sinks


def sink_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """All-quoted CSV, quotes doubled inside values, no header (exports and caches)."""
    df.write.mode(mode).option("quoteAll", True).option("escape", '"').csv(path)


def _delimited_field(c: Column, data_type: str) -> Column:
    """A value as delimited-file text: NULL is empty, timestamps 'yyyy-MM-dd HH:mm:ss',
    numbers plain, and each CR or LF inside a string one space."""
    if data_type.startswith("timestamp"):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif data_type == "string":
        text = F.translate(c, "\r\n", "  ")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def delimited_line(df: DataFrame, sep: str = "~") -> Column:
    """A row of ``df`` as one line: its values joined by ``sep``, never quoted or trimmed."""
    return F.concat_ws(sep, *[_delimited_field(F.col(name), kind) for name, kind in df.dtypes])


def sink_delimited_report(df: DataFrame, path: str, sep: str = "~") -> None:
    """A header line, then one ``sep``-separated line per row.

    The header is the first part file and no other part repeats it, so the part files
    concatenated in name order are the report, in the row order of ``df``.
    """
    header = df.sparkSession.range(0, 1, 1, 1).select(F.lit(sep.join(df.columns)).alias("line"))
    header.unionByName(df.select(delimited_line(df, sep).alias("line"))).write.mode("overwrite").text(path)


def sink_text_lines(lines: DataFrame, path: str, partitions: int | None = None) -> None:
    """Numbered lines ``(line_no, line)`` as a text file written in parallel.

    Lines are range-partitioned on ``line_no`` and sorted within each range, so the
    part files, concatenated in name order, are the file in line order; no single
    task ever holds all lines.
    """
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartitionByRange(n, "line_no").sortWithinPartitions("line_no").select("line")
        .write.mode("overwrite").text(path)
    )


def sink_dated_report(df: DataFrame, root: str, audience: str, run_date: str, order: Sequence[Column] = ()) -> None:
    """One report per audience and day; rewriting a day replaces only that day.

    With ``order`` the day's part files, in name order, hold the rows in that order.
    """
    dated = df.withColumn("run_date", F.lit(run_date).cast("date"))
    (
        (dated.orderBy("run_date", *order) if order else dated)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(f"{root.rstrip('/')}/{audience}")
    )


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
              batch_size: int = 10000) -> None:
    """Rows loaded into a database table with batched inserts."""
    df.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties or {})
