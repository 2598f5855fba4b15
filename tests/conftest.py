"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection with the input tables registered as views."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from ecospark.session import DEFAULT_CONF


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ecospark-tests-")
    builder = (SparkSession.builder.master("local[*]").appName("ecospark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _text(v) -> str:
    """One array element as text; dates, timestamps and missing values of
    either library alike."""
    if v is None or v is np.ma.masked or (isinstance(v, (float, np.floating)) and v != v):
        return "NULL"
    if isinstance(v, (float, np.floating)):
        return repr(float(v))
    if isinstance(v, (np.datetime64, pd.Timestamp)):
        v = pd.Timestamp(v)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    return v.isoformat() if hasattr(v, "isoformat") else repr(v)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: repr([_text(x) for x in v])
                              if isinstance(v, (list, np.ndarray)) else v)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6,
                        atol: float = 1e-9) -> None:
    """Same columns in order, same multiset of rows; floats within tolerance,
    NaN and NULL treated alike."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    g, e = _normalise(got), _normalise(expected)
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = (a.isna() & b.isna()) | (a.astype(str) == b.astype(str))
        assert bool(np.all(ok)), f"column {c}: {int((~np.asarray(ok)).sum())} values differ"
