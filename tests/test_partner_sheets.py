"""Partner loads on a few rows, with the rows that they should give."""

from __future__ import annotations

import datetime as dt

from quartermart.plans import partners

DAY = dt.date(2019, 5, 2)


def test_sales_team_lists_each_contact_once(spark):
    rows = [(1, "Ann"), (1, "Ann"), (1, "Bo"), (2, None), (None, "Cy"), (3, "Ann")]
    master = spark.createDataFrame(rows, "partner_id long, primary_cdm string")
    found = partners.sales_team(master, DAY)
    assert found.columns == ["partner_id", "sales_team_member", "contact_type", "entry_date"]
    assert sorted(map(tuple, found.collect())) == [
        (1, "Ann", "Primary CDM", DAY), (1, "Bo", "Primary CDM", DAY), (3, "Ann", "Primary CDM", DAY)]


def test_benefits_come_from_active_programmes(spark):
    rows = [(1, "Storage", "Active", "A", "Large"), (1, "Storage", "Active", "A", None), (1, "Cloud", "Expired", "B", "Small"),
            (2, "Cloud", None, "B", "Small"), (None, "Cloud", "Active", "B", None)]
    programs = spark.createDataFrame(rows, "partner_id long, program_name string, program_status string, "
                                           "discount_level string, install_base_tier string")
    found = partners.program_benefits(programs, DAY)
    assert found.columns == ["partner_id", "program_name", "program_benefit", "entry_date"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, "Storage", "Discount level A", DAY), (1, "Storage", "Install base tier Large", DAY),
        (None, "Cloud", "Discount level B", DAY)], key=str)
