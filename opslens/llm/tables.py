"""Helpers the corpus operators share: reading tables and cutting lineage through the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def python_rows(documents: DataFrame) -> DataFrame:
    """``documents``, with the session set to hand Python 1,000 rows at a time.

    Spark's default of 10,000 whole texts costs each task tens of megabytes on both sides.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return documents


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder under the cluster's checkpoint folder and read back.

    Later steps then start from files that every executor sees, so a lost executor
    costs only its own tasks, and joins on the result can be split when skewed.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
