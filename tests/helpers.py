"""Comparison of Spark results with DuckDB's, and tables folders for single tests."""

from __future__ import annotations

import datetime
import math


def duck(base_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ("payment_attempts", "provider_fees", "attempt_files", "url_reviews"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) >= 1):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        # Dates come back from DuckDB as midnight timestamps.
        return pd.Timestamp(v).isoformat().replace("T00:00:00", "")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(f"{float(v):.9g}")
    return v


def rows_of(pdf) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected_pdf):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected_pdf.columns)
    a, b = rows_of(got), rows_of(expected_pdf)
    assert len(a) == len(b)
    if a != b:
        sb = set(b)
        diff = [x for x in a if x not in sb][:5]
        raise AssertionError(f"rows differ, e.g. {diff}")


def write_tables(spark, folder, attempts, fees_dir, parts=1):
    """A tables folder with the given attempts, as ``parts`` files, and the fees of ``fees_dir``."""
    from routewise.sources.tables import read_fee_table, table_path

    attempts.repartitionByRange(parts, "row_id").write.parquet(table_path(str(folder), "payment_attempts"))
    read_fee_table(spark, fees_dir).write.parquet(table_path(str(folder), "provider_fees"))
    return str(folder)
