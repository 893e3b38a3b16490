import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "fire_detections",
    "fire_files",
    "deforestation_patches",
    "indigenous_lands",
    "conservation_units",
    "biomes",
    "subdistricts",
)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def norm(v):
    """Comparable form of a value: nulls and NaN alike, numbers rounded, times as text."""
    if v is None or v is pd.NaT or v is pd.NA:
        return (0,)
    if isinstance(v, (float, np.floating)):
        return (0,) if math.isnan(v) else (1, round(float(v), 6))
    if isinstance(v, (bool, np.bool_)):
        return (1, float(v))
    if isinstance(v, (int, np.integer)):
        return (1, float(v))
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date, np.datetime64)):
        return (2, pd.Timestamp(v).isoformat())
    return (3, str(v))


def rows_of(df: pd.DataFrame):
    return sorted(tuple(norm(v) for v in rec) for rec in df.itertuples(index=False, name=None))


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = rows_of(got)
    b = rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
