"""Work lists that need scores: partner names like missed ones, and mismatched systems."""

from __future__ import annotations

import random

from helpers import duck
from pyspark.sql import functions as F

from quartermart.functions.similarity import similarity_score
from quartermart.plans import bookings, installed, loads, name_candidates, refresh
from quartermart.plans.partners import partner_master_dedup
from quartermart.sources.warehouse import Warehouse


def test_bounds_lose_no_close_name():
    draw = random.Random(1)
    base = ["".join(draw.choices("ABCDE ÄÖ", k=draw.randint(1, 14))) for _ in range(150)]
    near = [name[:i] + draw.choice("ABX") + name[i + draw.randint(0, 1):] for name in base for i in [draw.randint(0, len(name))]]
    for least in (75, 90, 100):
        expected = {(i, j, s) for i, a in enumerate(near) for j, b in enumerate(base) if (s := similarity_score(a, b)) >= least}
        assert set(name_candidates.close_names(near, base, least)) == expected
    assert name_candidates.close_names([], base, 90) == name_candidates.close_names(base, [], 90) == []


def test_candidates_match_all_pairs(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(name_candidates, "BLOCK_NAMES", 40)
    found = {tuple(r) for r in name_candidates.partner_name_candidates(spark, tiny_dir, 85).collect()}
    missed = dict(duck(tiny_dir).execute(bookings.ALL_BOOKINGS_CHAIN_SQL.replace(
        "corporate_flag = 'Y' AND transaction_ts IS NOT NULL", "true").replace("AND protection_class IN (1000, 2000, 3000)", "") + """
        SELECT name, count(DISTINCT booking_line_id) FROM (
          SELECT booking_line_id, upper(trim(distributor_name)) AS name FROM rm WHERE distributor_partner_id IS NULL
          UNION ALL SELECT booking_line_id, upper(trim(sold_to_name)) FROM rm WHERE sold_to_partner_id IS NULL)
        WHERE name NOT IN ('', 'UNKNOWN') GROUP BY name""").fetchall())
    names = {r.name_key: r.partner_id for r in partner_master_dedup(spark, tiny_dir).collect()}
    expected = {(party, name, partner, score, lines) for party, lines in missed.items() for name, partner in names.items()
                if name and (score := similarity_score(party, name)) >= 85}
    assert found and found == expected


def test_missed_names_are_found_once(spark, tiny_dir):
    """Names are compared from storage, so the booking lines are not matched again."""
    assert not [f for f in name_candidates.partner_name_candidates(spark, tiny_dir).inputFiles() if "booking_lines" in f]


def test_candidates_of_odd_names(spark):
    missed = spark.createDataFrame([("ACME LTD", 3), ("ÅCME", 1)], "party_name string, missed_lines long")
    names = spark.createDataFrame([("ACME LTD", 7), ("", 8), ("ACME LTDA", None)], "name_key string, partner_id long")
    found = {tuple(r) for r in name_candidates.candidates(missed, names).collect()}
    assert found == {("ACME LTD", "ACME LTD", 7, 100, 3), ("ACME LTD", "ACME LTDA", None, similarity_score("ACME LTD", "ACME LTDA"), 3)}
    assert name_candidates.candidates(missed.limit(0), names).collect() == []
    assert name_candidates.candidates(missed, names.limit(0)).collect() == []


def test_review_list_is_numbered_in_order(spark, small_dir, scratch_dir):
    listed = loads.installed_mismatch_review_list(spark, small_dir, warehouse_root=scratch_dir)
    rows = sorted(listed.collect(), key=lambda r: r.list_position)
    assert [r.list_position for r in rows] == list(range(1, len(rows) + 1)) and rows

    def key(row):
        return [(v is None, v if v is not None else "") for v in (row[c] for c in installed.REVIEW_ORDER)]

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
    w = Warehouse(spark, scratch_dir)
    mismatched = w.read("installedbase_bookings").select("order_number", "serial_number", "object_key", "account_name").distinct()
    assert listed.select(*mismatched.columns).distinct().count() == mismatched.count()
    reps = {}
    for key_, number in duck(small_dir).execute("SELECT rep_key, rep_number FROM rep_history").fetchall():
        reps.setdefault(key_, set()).add(number)
    booked = {}
    for order, account, rep in duck(small_dir).execute("SELECT order_number, end_customer_name, rep_key FROM booking_lines").fetchall():
        booked.setdefault((order, account), set()).update(reps.get(rep, ()))
    expected = {(m.order_number, m.object_key, m.account_name, rep) for m in mismatched.collect()
                for rep in booked[m.order_number, m.account_name] or {None}}
    assert {(r.order_number, r.object_key, r.account_name, r.rep_number) for r in rows} == expected


def test_numbering_over_many_ranges(spark, scratch_dir):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 > 0, (F.col("id") * 7919) % 5003).alias("a"), F.col("id").alias("b"))
    numbered = refresh.number_rows(Warehouse(spark, scratch_dir), rows.repartition(8), ["a", "b"], "n").collect()
    ordered = sorted(numbered, key=lambda r: r.n)
    assert [r.n for r in ordered] == list(range(1, 5001))
    assert [(r.a is None, r.a or 0, r.b) for r in ordered] == sorted((r.a is None, r.a or 0, r.b) for r in ordered)
