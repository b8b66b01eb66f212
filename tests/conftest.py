import os

import duckdb
import pandas as pd
import pytest

from keyflow.session import local_session

LOG_TABLES = ["word_lines", "color_votes", "bank_txns", "profile_log", "purchase_log"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="keyflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    """Rows in a canonical order with comparable types (UTC-naive timestamps, bytes, datetimes)."""
    import datetime

    df = df.copy()
    for c in df.columns:
        col = df[c]
        if str(col.dtype).startswith("datetime64"):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]")
        elif col.dtype == object:
            if col.map(lambda v: isinstance(v, datetime.date)).any():
                df[c] = pd.to_datetime(col).astype("datetime64[us]")
            else:
                df[c] = col.map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    pd.testing.assert_frame_equal(normalized(got), normalized(expected), check_dtype=False)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
