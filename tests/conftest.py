"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB view of them."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from flowlens.plans import forests
from flowlens.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="flowlens-test-ck-")
    session = build_session("local[8]", app="flowlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def short_reranker():
    """Tests of jobs use a reranker of few rounds; how many rounds are kept is tested with the boosted trees."""
    forests.RERANKER["max_iter"] = 40


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).value // 1000 if v.tzinfo else v.value // 1000
    if hasattr(v, "asDict"):
        v = v.asDict()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(_cell(x) for x in v.values())
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    return tuple((0, "") if c is None else (1, str(c) if not isinstance(c, (int, float)) else f"{c:+.6e}")
                 for c in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return sorted(out, key=_sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Row multisets are equal up to a relative float tolerance; column names and order must match."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, b = rows_of(actual), rows_of(expected)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
