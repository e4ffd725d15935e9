"""The reports, each a lazy function of named tables and parameters.

* ``refunds``   -- refund bands, undelivered refunds, cost per order, ratios.
* ``delivery``  -- seamless-delivery fact table, near-pickup cancellations,
  late retail orders, campaign delay refunds.
* ``support``   -- contact-latency histogram, unreachable customers, daily counts,
  weekly and lateness-band contact rates.
* ``ratings``   -- recent rating comments, vendor summaries.
* ``csat``      -- survey scores beside claim status, order comments.
* ``darkstore`` -- dark-store order dossier.
* ``risk``      -- fraud false-positive review sheet, red-filter false positives.
* ``experience`` -- stored table of order experiences, reorders after them.
* ``refund_audits`` -- overpaid orders, refund-prone items, unbacked refunds, account rings.
* ``approx``    -- sketch-based aggregates for large ranges.
* ``genuine``   -- genuine-customer scoring model.

Customer groups linked through a shared phone number are built by
``cxlens.operators.linking``.
"""
