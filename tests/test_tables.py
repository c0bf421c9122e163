"""Jobs compared with their reference SQL (run in DuckDB) over the shipped tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from keyflow.plans import clicks, counts, enrich
from keyflow.plans import sql as reference_sql


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(seq):
    return sorted((tuple(norm(v) for v in r) for r in seq), key=repr)


def reference(folder: str, name: str):
    con = duckdb.connect()
    for t in ["user_clicks", "user_regions", "topic_records"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(reference_sql.load(name))
    return [d[0] for d in cur.description], cur.fetchall()


def test_approximate_users_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    approx = {r.region: r.approx_users for r in enrich.approx_users_per_region(spark, folder).collect()}
    t = enrich.TableSet(spark, folder)
    flagged = enrich.flag_clicks(enrich.lookup_regions(t.clicks(), t.region_changes()))
    exact = {r.region: r.n for r in flagged.where("violation IS NULL").groupBy("region")
             .agg(enrich.F.count_distinct("user_key").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n
