"""Reusable operators on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quartermart.functions.fiscal import FiscalQuarter
from quartermart.operators.bands import date_band_pairs, distance_flags
from quartermart.operators.components import connected_components
from quartermart.operators.lookups import (master_by_key, not_in, rank_one_rows, top_row_per_key,
                                           update_from_lookup, waterfall_lookup)
from quartermart.operators.tiers import split_tiers, tier_flags
from quartermart.plans import bookings, hierarchy
from quartermart.plans.partners import company_groups
from quartermart.plans.reversals import matches
from quartermart.sources.tables import Inputs

MASTER = "partner_id bigint, partner_name string, business_right_status string, company_master_id bigint"


def test_master_prefers_status_then_lowest_id(spark):
    master = spark.createDataFrame([(7, "N", "Active", None), (3, "N", "Inactive", None), (2, "N", None, None),
                                    (9, "N", "Active", None), (None, "N", "Active", None)], MASTER)
    keyed = master_by_key(master, F.col("partner_name")).collect()
    assert [(r.key, r.value) for r in keyed] == [("N", 7)]


def test_waterfall_first_rule_wins_and_keeps_rows(spark):
    master = spark.createDataFrame([(1, "ALPHA", "Active", 10), (2, "BETA", "Active", 20)], MASTER)
    facts = spark.createDataFrame([(1, "ALPHA", 20), (2, "alpha", 20), (3, None, None), (4, "GAMMA", 99),
                                   (4, "GAMMA", 99)], "id int, name string, company bigint")
    names = master_by_key(master, F.upper(F.trim("partner_name")))
    companies = master_by_key(master, F.col("company_master_id"))
    out = waterfall_lookup(facts, [("name", names), ("company", companies)], "pid")
    got = sorted((r.id, r.pid) for r in out.collect())
    assert got == [(1, 1), (2, 2), (3, None), (4, None), (4, None)]


def test_not_in_is_null_aware(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert sorted(r.k for r in not_in(left, "k", spark.createDataFrame([(1,)], "v int"), "v").collect()) == [2]
    assert not_in(left, "k", spark.createDataFrame([(1,), (None,)], "v int"), "v").count() == 0
    assert not_in(left, "k", spark.createDataFrame([], "v int"), "v").count() == 3


def test_top_row_and_rank_ties(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("a", 3, 5), ("b", 4, 1)], "k string, id int, v int")
    latest = top_row_per_key(df, ["k"], [F.col("v").isNull(), F.col("v"), F.col("id")], ["id", "v"], descending=True)
    assert sorted((r.k, r.id) for r in latest.collect()) == [("a", 1), ("b", 4)]
    ties = rank_one_rows(df.filter(F.col("v").isNotNull()), ["k"], F.col("v"))
    assert sorted((r.k, r.id) for r in ties.collect()) == [("a", 2), ("a", 3), ("b", 4)]


def test_band_pairs_and_flags(spark):
    days = [dt.date(2018, 8, d) for d in (1, 1, 4, 7, 20)]
    df = spark.createDataFrame([(1, "C", d) for d in days] + [(None, "C", days[0]), (1, None, days[0])],
                               "p bigint, c string, d date")
    pairs = date_band_pairs(df, ["p", "c"], "d")
    assert pairs.count() == 6
    flags = {r.d.day: r for r in distance_flags(pairs, ["p", "c"], "d").collect()}
    assert sorted(flags) == [1, 4, 7]
    assert (flags[1].day_3_flag, flags[1].day_6_flag, flags[1].day_1_flag) == ("Y", "Y", "N")
    assert (flags[4].day_3_flag, flags[4].day_6_flag) == ("Y", "N")


def test_tiers(spark):
    df = spark.createDataFrame([(1, 1, 2), (2, 1, 1), (3, None, 2), (4, None, None)], "id int, p bigint, s bigint")
    t1, t2 = tier_flags(F.col("p"), F.col("s"))
    flagged = df.select("*", t1.alias("tier1_flag"), t2.alias("tier2_flag"))
    assert [(r.tier1_flag, r.tier2_flag) for r in flagged.orderBy("id").collect()] == [
        ("Y", "Y"), ("Y", "N"), ("Y", "N"), ("N", "N")]
    rows = split_tiers(flagged, "p", "s").collect()
    got = sorted((r.id, r.tier_label, r.credited_partner_id) for r in rows)
    assert got == [(1, "Tier 1", 1), (1, "Tier 2", 2), (2, "Tier 1", 1), (3, "Tier 1", None)]


def test_update_from_lookup(spark):
    rows = spark.createDataFrame([(1, "old"), (2, "old"), (None, "old")], "k int, v string")
    lookup = spark.createDataFrame([(1, "new")], "k int, w string")
    got = sorted((r.k or 0, r.v) for r in update_from_lookup(rows, lookup, ["k"], "v", "w").collect())
    assert got == [(0, None), (1, "new"), (2, None)]
    twice = spark.createDataFrame([(1, "a"), (1, "b")], "k int, w string")
    with pytest.raises(Exception):
        update_from_lookup(rows, twice, ["k"], "v", "w").collect()


def test_probe_normalisation_and_exclusive_rejects(spark, tiny_dir):
    chain = bookings.BookingsChain(Inputs(spark, tiny_dir))
    master = Inputs(spark, tiny_dir).partner_master
    strict = bookings.distributor_match(chain.extract, master)
    loose = bookings.distributor_match(chain.extract, master, normalize_probes=True)
    assert loose.count() == strict.count()
    assert loose.filter("partner_id IS NOT NULL").count() >= strict.filter("partner_id IS NOT NULL").count()
    published = chain.published
    accepted = published.filter(bookings.accepted_condition()).count()
    exclusive = published.filter(bookings.rejected_condition(exclusive=True)).count()
    assert accepted + exclusive == published.count()


def test_accepted_and_rejected_cover_published(spark, small_dir):
    published = bookings.BookingsChain(Inputs(spark, small_dir)).published
    either = published.filter(bookings.accepted_condition() | bookings.rejected_condition())
    assert either.count() == published.count()


def test_hierarchy_branches_are_disjoint(spark, small_dir):
    rows = hierarchy.sales_hierarchy(spark, small_dir).select("rep_number", "branch").distinct().collect()
    branches: dict = {}
    for r in rows:
        branches.setdefault(r.rep_number, set()).add(r.branch)
    assert all(len(b) == 1 for b in branches.values())


def test_reversal_sign_pairs(spark):
    pairs = {"A": ("100", "-100"), "B": ("-100", "100"), "C": ("100", "100"), "D": ("0", "0"),
             "E": ("-100", "-100"), "F": ("100", "-99")}
    rows = []
    for order, (p, q) in pairs.items():
        rows.append((order, "2019Q2", "2019Q3", Decimal(p)))
        rows.append((order, "2019Q3", "2019Q4", Decimal(q)))
    rows.append((None, "2019Q2", "2019Q3", Decimal("5")))
    rows.append((None, "2019Q3", "2019Q4", Decimal("5")))
    pos = spark.createDataFrame(rows, "order_number string, transaction_quarter string, next_quarter string, "
                                      "net_amount decimal(28,2)")
    q = FiscalQuarter.parse("2019Q3")
    assert sorted(r.order_number for r in matches(pos, q).collect()) == ["A", "B", "C", "D"]
    assert sorted(r.order_number for r in matches(pos, q, opposite_signs=True).collect()) == ["A", "B", "D"]


def test_deal_desk_thresholds(spark):
    rows = [("Q1", "2019Q2", "EMEA", "Standard", Decimal("1000000.00")),
            ("Q2", "2019Q2", "EMEA", "Standard", Decimal("600000.00")),
            ("Q2", "2019Q2", "EMEA", None, Decimal("400000.01")),
            ("Q3", "2019Q2", "EMEA", None, Decimal("2000000.00")),
            ("Q4", "2019Q2", "EMEA", "ELA - Initial", Decimal("700000.00")),
            ("Q4", "2019Q2", "EMEA", "Renewal", Decimal("300000.01")),
            ("Q5", "2019Q2", "Asia Pacific", "Renewal", Decimal("500000.01")),
            (None, "2019Q2", "EMEA", "ELA - Initial", Decimal("5"))]
    lines = spark.createDataFrame(rows, "quote_number string, fiscal_quarter string, sales_geo string, "
                                        "agreement_code string, sale_amount_usd decimal(18,2)")
    got = sorted((r.quote_number, r.deal_desk_reason) for r in bookings.deal_desk_flags(lines).collect())
    assert got == [("Q2", "EMEA- Booking Amount > $1M"), ("Q4", "ELA - Initial"),
                   ("Q4", "EMEA- Booking Amount > $1M"), ("Q5", "Asia Pacific- Booking Amount > $500K")]


def test_former_rep_branches(spark):
    schema = ("rep_key bigint, rep_number string, rep_name string, employee_id string, login string, "
              "organization string, territory_key bigint, rep_level string, rep_type string, status string, "
              "pay_plan string, start_ts timestamp_ntz, end_ts timestamp_ntz, current_flag string")
    t0, t1, t2 = (dt.datetime(2017, 1, 1), dt.datetime(2018, 1, 1), dt.datetime(2019, 1, 1))
    # Made-up reps for the test: R1 left after an SR row and a newer manager row,
    # R2 is current, R3 was never SR, R4 has an open-ended row.
    reps = spark.createDataFrame([
        (1, "R1", "Ann", "000120", "ann", "o", 10, "SR", "T", "x", "p", t0, t1, "N"),
        (2, "R1", "Ann", "000120", "ann", "o", 10, "SM", "T", "x", "p", t1, t2, "N"),
        (3, "R2", "Bob", "0000", "bob", "o", 10, "SR", "T", "x", "p", t0, None, "Y"),
        (4, "R3", "Cy", None, "cy", "o", 10, "RD", "T", "x", "p", t0, t1, "N"),
        (5, "R3", "Cy", None, "cy", "o", 99, "RD", "T", "x", "p", t1, t2, "N"),
        (6, "R4", "Di", "7", "di", "o", 10, "AVP", "T", "x", "p", t0, None, "N"),
        (7, "R4", "Di", "7", "di", "o", 10, "AVP", "T", "x", "p", t1, t2, "N"),
    ], schema)
    territories = spark.createDataFrame([(10, "EMEA", "a", "b", "c", "d", "e", "f" * 60)],
                                        "territory_key bigint, geography string, multi_area string, area string, "
                                        "multi_region string, region string, district string, team string")
    former_sr = hierarchy.former_reps_branch(reps, territories).collect()
    assert [(r.rep_key, r.branch) for r in former_sr] == [(1, "former_sr")]
    other = sorted((r.rep_key, r.employee_number) for r in hierarchy.former_other_branch(reps, territories).collect())
    # R3's latest row has no territory and drops; R4's open-ended row is its latest.
    assert other == [(6, "7")]
    current = hierarchy.current_branch(reps, territories).collect()
    assert [(r.rep_key, r.employee_number, len(r.team)) for r in current] == [(3, None, 50)]


def test_company_groups_link_transitively(spark):
    # Made-up partner rows: 1-2 share a name (case and padding differ), 3's
    # alternate name is 2's name, 4 and 5 share only an alternate name, 6 and 7
    # share a company id, 8 has a blank name, and a row without an id is ignored.
    master = spark.createDataFrame([
        (1, "Acme", None, None), (2, " ACME ", None, None), (3, "Beta", "acme", None),
        (4, "Gamma", "Shared", None), (5, "Delta", "Shared", None), (6, "Eps", None, 77), (7, "Zeta", None, 77),
        (8, "  ", None, None), (None, "Acme", None, 77)],
        "partner_id bigint, partner_name string, alternate_name string, company_master_id bigint")
    got = sorted((r.partner_id, r.group_id, r.group_size) for r in company_groups(master).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 2), (7, 6, 2), (8, 8, 1)]


def test_components_of_long_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert len(found) == 43
