"""Fragments for the reference SQL (DuckDB dialect) that states what each job
returns. The reference SQL is written independently of the Spark code and is
only used to test it."""

from __future__ import annotations


def fq(d: str) -> str:
    """Fiscal quarter label of DATE expression ``d`` (years start 1 May)."""
    return (f"(CAST(year({d}) + CASE WHEN month({d}) >= 5 THEN 1 ELSE 0 END AS VARCHAR) || 'Q' || "
            f"CAST(((month({d}) + 7) % 12) // 3 + 1 AS VARCHAR))")


def fw(d: str) -> str:
    """Fiscal week of DATE expression ``d``: 1 + days since 1 May, div 7."""
    return (f"CAST(1 + date_diff('day', make_date(year({d}) - CASE WHEN month({d}) >= 5 THEN 0 ELSE 1 END, 5, 1), "
            f"{d}) // 7 AS INTEGER)")


def moq(d: str) -> str:
    """``QnMm`` label of DATE expression ``d``."""
    return (f"('Q' || CAST(((month({d}) + 7) % 12) // 3 + 1 AS VARCHAR) || 'M' || "
            f"CAST(((month({d}) + 7) % 12) % 3 + 1 AS VARCHAR))")


def day(ts: str) -> str:
    return f"CAST({ts} AS DATE)"


def master(key: str) -> str:
    """One partner id per non-NULL master key: status ascending, NULLs last, then lowest id."""
    return (f"(SELECT k, partner_id AS v FROM (SELECT {key} AS k, partner_id, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY business_right_status ASC NULLS LAST, partner_id ASC) AS rn "
            f"FROM partner_master WHERE partner_id IS NOT NULL AND {key} IS NOT NULL) WHERE rn = 1)")


def norm(c: str) -> str:
    return f"NULLIF(upper(trim({c})), '')"
