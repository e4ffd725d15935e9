"""Business rules of the reports as DataFrame-to-DataFrame transforms.

* ``orders``   -- validity, payment classes, vertical and business groups.
* ``delivery`` -- leg delays, order timings, stacking, local times, distance.
* ``support``  -- touched and basket-edited orders, latency buckets, chats.
* ``refunds``  -- refund shares, experiment segments, SKU lists.
* ``risk``     -- red-flag claims and per-customer history features.
"""
