"""Table maintenance as DataFrame algebra: each function returns a table's next state.

Parquet tables cannot be updated in place, so the next state is computed here and
stored as a new version by :class:`opslens.sources.store.VersionedTable`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_where(old: DataFrame, new: DataFrame, predicate: Column) -> DataFrame:
    """Delete the rows of ``old`` where ``predicate`` is TRUE, then add ``new``.

    Rows where the predicate is FALSE or NULL survive, as with SQL ``DELETE``.
    """
    return old.where(~F.coalesce(predicate, F.lit(False))).unionByName(new)


def missing_keys(df: DataFrame, stored: DataFrame, keys) -> DataFrame:
    """Rows of ``df`` whose key (non-NULL) is not in ``stored``: the work list."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.join(stored.select(*keys), keys, "left_anti")


def append_new(old: DataFrame, new: DataFrame, keys) -> DataFrame:
    """Insert the rows of ``new`` with unseen keys; stored rows are never updated."""
    return old.unionByName(missing_keys(new, old, keys))


def key_duplicates(df: DataFrame, keys) -> DataFrame:
    """Keys that occur more than once, with their count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
