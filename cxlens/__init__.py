"""Customer-experience analytics for a delivery marketplace, on Spark.

The library turns order, delivery, support, survey, refund and fraud-claim
tables into reports on delivery quality, lateness, cancellations, refund
cost, contact timing, satisfaction and fraud review.

Layers:

* ``cxlens.sources``    -- table loading with explicit schemas and scoping.
* ``cxlens.functions``  -- column helpers (ISO weeks, local wall clocks, ...).
* ``cxlens.operators``  -- reusable business rules as DataFrame transforms.
* ``cxlens.plans``      -- the reports, built from operators and built-ins.
* ``cxlens.streaming``  -- continuous versions of selected reports.
* ``cxlens.jobs``       -- one ``job(spark, root)`` per report that reads a
  warehouse folder and runs the report with its default parameters.
"""

__version__ = "0.1.0"
