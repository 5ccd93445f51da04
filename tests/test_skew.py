"""Operators on input where one key holds far more than a third of the rows:
results stay whole and equal a brute-force computation."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from quartermart.operators.bands import date_band_pairs
from quartermart.operators.lookups import master_by_key, top_row_per_key, waterfall_lookup


def test_hot_key_waterfall_keeps_every_row(spark):
    rows = [(i, "HOT" if i % 3 else f"N{i % 50}", None if i % 11 == 0 else i % 7) for i in range(3000)]
    facts = spark.createDataFrame(rows, "id int, name string, company bigint")
    master = spark.createDataFrame([(1, "HOT", "Active", None), (2, "N1", None, 3), (3, "N2", "Inactive", 4)],
                                   "partner_id bigint, partner_name string, business_right_status string, "
                                   "company_master_id bigint")
    out = waterfall_lookup(facts, [("name", master_by_key(master, F.col("partner_name"))),
                                   ("company", master_by_key(master, F.col("company_master_id")))], "pid")
    got = {r.id: r.pid for r in out.collect()}
    assert len(got) == len(rows) == out.count()
    names, companies = {"HOT": 1, "N1": 2, "N2": 3}, {3: 2, 4: 3}
    for i, name, company in rows:
        assert got[i] == names.get(name, companies.get(company))


def test_hot_key_band_pairs_match_brute_force(spark):
    base = dt.date(2018, 8, 1)
    rows = [(1, "HOT", base + dt.timedelta(days=d % 90)) for d in range(0, 2000, 3)]
    rows += [(2, "COLD", base + dt.timedelta(days=d)) for d in (0, 5, 30)] + [(None, "X", base)]
    df = spark.createDataFrame(rows, "p bigint, c string, d date")
    got = sorted((r.p, r.c, r.d, r.neighbor_date, r.day_distance)
                 for r in date_band_pairs(df, ["p", "c"], "d").collect())
    distinct = sorted({r for r in rows if r[0] is not None and r[1] is not None})
    want = sorted((a[0], a[1], a[2], b[2], abs((b[2] - a[2]).days))
                  for a, b in itertools.product(distinct, distinct)
                  if a[:2] == b[:2] and 1 <= abs((b[2] - a[2]).days) <= 7)
    assert got == want


def test_hot_key_top_row(spark):
    rows = [("HOT", i, i % 5) for i in range(5000)] + [("COLD", 1, None), ("COLD", 2, 3)]
    df = spark.createDataFrame(rows, "k string, id int, v int")
    top = top_row_per_key(df, ["k"], [F.col("v").isNull(), F.col("v"), F.col("id")], ["id", "v"])
    assert sorted((r.k, r.id, r.v) for r in top.collect()) == [("COLD", 2, 3), ("HOT", 0, 0)]
