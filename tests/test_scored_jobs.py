"""Jobs that score names have no SQL statement of their result; they are checked
against a plain-Python computation over the same rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quartermart.functions.similarity import similarity_score
from quartermart.plans import bookings, installed


def test_compliance_scores_and_territory(spark, tiny_dir):
    out = bookings.bookings_compliance(spark, tiny_dir).collect()
    fallback = bookings.bookings_partner_fallback(spark, tiny_dir)
    assert len(out) >= fallback.count()
    master = pq.read_table(f"{tiny_dir}/partner_master.parquet").to_pylist()
    by_id: dict = {}
    for row in master:
        if row["partner_id"] is not None:
            by_id.setdefault(row["partner_id"], []).append(row)

    def joined(parts):
        return " ".join("" if p is None else p for p in parts)

    for r in out:
        ship = joined([None if v == "UNKNOWN" else v for v in (r.ship_to_line1, r.ship_to_line2, r.ship_to_line3,
                                                                 r.ship_to_line4, r.ship_to_city, r.ship_to_country,
                                                                 r.ship_to_postcode)])
        rows = by_id.get(r.partner_id, [])
        if not rows:
            assert r.address_score == 0
        else:
            allowed = {similarity_score(joined([m["address_line1"], m["address_line2"], m["address_line3"],
                                                m["city"], m["country"], m["zip"]]), ship) for m in rows}
            assert r.address_score in allowed
        listed = {(c or "").strip().upper() for m in rows for c in (m["selling_territories"] or []) if c is not None}
        expected = "Null" if r.ship_to_country is not None and r.ship_to_country.strip().upper() in listed \
            else r.ship_to_country
        assert r.partner_territory == expected
        assert r.tier1_flag == ("Y" if r.partner_id is not None or r.sold_to_partner_id is not None else "N")


def test_installed_scores_and_mismatches(spark, small_dir):
    scored = installed.installed_booking_scores(spark, small_dir).collect()
    assert scored
    for r in scored:
        assert r.customer_parent_score == similarity_score(r.account_name, r.site_parent_name)
        assert r.owner_parent_score == similarity_score(r.account_name, r.owner_parent_name)
        assert r.owner_name_score == similarity_score(r.account_name, r.owner_name)
    kept = installed.installed_booking_mismatches(spark, small_dir).collect()

    def outside(row):
        if row.account_name is None:
            return False
        names = (row.site_parent_name, row.owner_parent_name, row.owner_name)
        if any(n is None for n in names):
            return False
        plain = all("%" not in n and "_" not in n for n in names)
        return (not plain) or all(n.upper() not in row.account_name.upper() for n in names)

    expected = [r for r in scored if max(r.customer_parent_score, r.owner_parent_score, r.owner_name_score) < 70
                and outside(r)]
    assert len(kept) == len(expected)


def test_name_pairs_distinct(spark, tiny_dir):
    out = installed.name_similarity_scores(spark, tiny_dir).collect()
    pairs = {(r.left_name, r.right_name) for r in out}
    assert len(pairs) == len(out)
    for r in out:
        assert r.score == similarity_score(r.left_name, r.right_name)


def test_csv_round_trip_keeps_odd_text(spark, scratch_dir):
    from quartermart.sources.files import read_csv, write_csv
    # Made-up rows for the test: quotes, commas, padding, line breaks, empty text and NULL.
    df = spark.createDataFrame([(1, 'a "quoted", name', " padded "), (2, "", None), (3, "line\nbreak", "x")],
                               "id int, a string, b string")
    write_csv(df, f"{scratch_dir}/out", single_file=True)
    back = read_csv(spark, f"{scratch_dir}/out", df.schema)
    expected = [(1, 'a "quoted", name', " padded "), (2, "", None), (3, "line\nbreak", "x")]
    assert sorted(tuple(r) for r in back.collect()) == expected
    assert len([p for p in os.listdir(f"{scratch_dir}/out") if p.endswith(".csv")]) == 1
    assert back.filter(F.col("b").isNull()).count() == 1
    with open(next(f"{scratch_dir}/out/{p}" for p in os.listdir(f"{scratch_dir}/out") if p.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "id,a,b"
