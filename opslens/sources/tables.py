"""Loading the operations tables from a folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators.keyed import one_per_key


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class OpsTables:
    """Lazy handles on the landed tables of one site under ``root``.

    Each attribute is a plain Parquet scan; projections and filters applied later
    reach the scan through Catalyst (column pruning and pushed filters).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def ticket_export(self) -> DataFrame:
        return self.read("ticket_export")

    @cached_property
    def fetched_pages(self) -> DataFrame:
        return self.read("fetched_pages")

    @cached_property
    def text_cache(self) -> DataFrame:
        return self.read("text_cache")

    @cached_property
    def change_items(self) -> DataFrame:
        return self.read("change_items")

    @cached_property
    def report_feedback(self) -> DataFrame:
        return self.read("report_feedback")

    @cached_property
    def list_lines(self) -> DataFrame:
        return self.read("list_lines")

    @cached_property
    def block_events(self) -> DataFrame:
        return self.read("block_events")

    @cached_property
    def alert_mails(self) -> DataFrame:
        return self.read("alert_mails")

    @cached_property
    def vm_partitions(self) -> DataFrame:
        return self.read("vm_partitions")

    @cached_property
    def vm_health(self) -> DataFrame:
        return self.read("vm_health")

    @cached_property
    def directory_accounts(self) -> DataFrame:
        return self.read("directory_accounts")

    @cached_property
    def portal_hits(self) -> DataFrame:
        return self.read("portal_hits")

    def list_file(self, file_name: str) -> DataFrame:
        """The lines of one list file as ``(line_no, line)``, copies counted once."""
        lines = self.list_lines.where(F.col("file_name") == F.lit(file_name)).select("line_no", "line")
        return one_per_key(lines, "line_no")
