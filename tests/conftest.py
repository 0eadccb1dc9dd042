import os
import time
from collections import Counter
from datetime import datetime

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "ticket_export", "fetched_pages", "text_cache", "change_items", "report_feedback", "list_lines",
    "block_events", "alert_mails", "vm_partitions", "vm_health", "directory_accounts", "portal_hits",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from opslens.session import build_session

    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    }
    session = build_session("local[8]", "opslens-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the test data")
    return path


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


def _norm(v):
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df):
    return norm_rows(df.collect())


def duck_rows(con, sql):
    return norm_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql, ordered_by=None):
    """Equal multisets of rows; with ``ordered_by`` also the same sequence of that key."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    gc, wc = Counter(got), Counter(want)
    missing = list((wc - gc).elements())[:5]
    extra = list((gc - wc).elements())[:5]
    assert gc == wc, f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}"
    if ordered_by is not None:
        idx = df.columns.index(ordered_by)
        assert [r[idx] for r in got] == [r[idx] for r in want]
