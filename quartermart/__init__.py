"""quartermart: fiscal-quarter sales-channel marts built as Spark DataFrame jobs.

The package turns raw booking, invoice, partner, fund, sales-rep, installed-base
and price-approval tables into quarter-partitioned marts:

* ``functions``  - Column expressions: fiscal calendar, name cleaning, similarity.
* ``operators``  - reusable DataFrame operators: waterfall lookups, top-1 per key,
  band joins, tier splits, masking.
* ``sources``    - declared-schema table readers, JDBC and CSV connectors, and the
  warehouse of quarter-partitioned marts.
* ``plans``      - the business jobs composed from those operators.
* ``streaming``  - Structured Streaming versions of the running totals.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
