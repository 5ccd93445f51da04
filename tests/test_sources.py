"""The sample steps report and the argument checks of the database connectors."""

from __future__ import annotations


import pytest

from quartermart.plans.employees import employee_steps
from quartermart.sources.jdbc import read_jdbc_table, write_jdbc


def test_employee_steps(spark):
    people = spark.createDataFrame([(1, "Ada", "Lovelace", 1), (2, "Alan", None, 4)],
                                   "id long, first_name string, second_name string, floor long")
    assert sorted(tuple(r) for r in employee_steps(people).collect()) == [(1, "Ada Lovelace", 21), (2, "Alan", 84)]


def test_jdbc_arguments_checked(spark):
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:none", "t", partition_column="id")
    with pytest.raises(ValueError):
        write_jdbc(spark.range(1), "jdbc:none", "t", mode="upsert")
