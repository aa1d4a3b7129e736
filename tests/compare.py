"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLE_NAMES = ("beneficiary_summary", "beneficiary_years", "claims_inpatient",
                   "claims_outpatient", "claims_carrier", "carrier_lines", "icd10_code_lines", "ccsr_mappings",
                   "hcc_crosswalk", "gem_map", "hcc_weights")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, datetime.datetime):
        return value.date()
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, con, sql: str, limit_diff: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows; empty when equal."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    result = con.execute(sql)
    duck_cols = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {spark_df.columns} vs {duck_cols}")
        return problems
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:limit_diff]
        only_duck = list((b - a).elements())[:limit_diff]
        problems.append(f"rows differ: spark={len(spark_rows)} duckdb={len(duck_rows)}; "
                        f"only spark {only_spark}; only duckdb {only_duck}")
    return problems
