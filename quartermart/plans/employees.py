"""A sample report: per employee, the id, the full name and the steps to the desk
(floor times steps per floor)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps climbed per floor in the sample report.
STEPS_PER_FLOOR = 21


def employee_steps(employees: DataFrame, steps_per_floor: int = STEPS_PER_FLOOR) -> DataFrame:
    """``id``, ``name`` (first and second name joined by a space) and
    ``steps_to_desk`` from a frame of (id, first_name, second_name, floor)."""
    return employees.select(
        "id", F.concat_ws(" ", F.col("first_name"), F.col("second_name")).alias("name"),
        (F.col("floor") * F.lit(steps_per_floor)).cast("bigint").alias("steps_to_desk"))
