"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "contigs",
    "ref_tiles",
    "exome_targets",
    "sam_records",
    "fastq_reads",
    "known_sites",
    "curated_calls",
    "sample_calls",
)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(_norm(v))
        rows.append(tuple(vals))
    return cols, rows


def diff(df, data_dir: str, sql: str) -> str:
    """Empty when both results hold the same columns and rows, else a description."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"{len(srows)} vs {len(drows)} rows; only spark: {only_s}; only duckdb: {only_d}"
