"""Default parameters and vocabularies of the reports.

Matching against these lists is exact and case-sensitive unless a report
says otherwise.  Every report takes them as arguments; these are defaults.
"""

import datetime as dt

# Markets: the home market nearly every report scopes to, and its sister.
HOME = "HOME_BD"
SISTER = "SISTER_BD"
HOME_ZONE = "Asia/Dhaka"
MANAGEMENT_GROUP = "Asia Pacific Group"

# Snapshot date the jobs use by default in place of "today".
AS_OF = dt.date(2024, 3, 15)

# Order statuses that count as delivered, and the decline reason that also
# makes an order valid.
VALID_STATUS_CODES = (621, 612, 68)
NEVER_RECEIVED_REASON = "Customer never received the order"

# Payment titles classed as online payment ("OP"), and the cash title.
ONLINE_PAYMENT_TITLES = ("Online Payment", "Mobile Wallet", "Gateway Standalone", "Gateway Online")
CASH_PAYMENT_TITLE = "Cash On Delivery"
# Payment method codes classed as cash.
CASH_PAYMENT_CODES = ("COD", "invoice")

# Logistics vertical of dark stores, and the shop verticals grouped as "shops".
DARKSTORE_VERTICAL = "darkstores"
SHOP_VERTICALS = (
    "butchery", "fruits_and_vegetables", "supermarket", "fishery", "snacks_and_sweets",
    "beauty", "stationery_and_books", "bakery", "flowers_and_plants", "health_and_wellness",
    "pets", "mother_and_baby", "mini_market", "home_and_gifts", "courier_business",
    "convenience", "electronics",
)

# Retail verticals (refund table spelling) of the refund cost-per-order report.
RETAIL_REFUND_VERTICALS = (
    "supermarket", "health_and_wellness", "electronics", "convenience", "Fruits & Vegetables",
    "Minimarket", "Butchery", "beauty", "Fishery", "pets", "mother_and_baby",
    "stationery_and_books", "flowers",
)
# Refund flags that must all be true for the cost-per-order numerator.
REFUND_COST_FLAGS = ("is_pdc_refunded_or_compensated", "is_pdc_refunded",
                     "is_reactive_comp", "is_compensated")

# Compensation experiment segments: (substring of the experiment name, label),
# first match wins.  The first pattern keeps the upstream misspelling.
EXPERIMENT_CATEGORIES = (
    ("Acqusition", "Acquisition"),
    ("Bad CX", "Bad CX"),
    ("Cat 1", "Cat 1"),
    ("Cat 2", "Cat 2"),
    ("Cat 3", "Cat 3"),
    ("Cat 4", "Cat 4"),
    ("Subscriber", "Subscriber"),
    ("Fallback", "Fallback"),
    ("Churning", "Churning"),
)

# Contact reasons of the topping-refund report.
TOPPING_REASONS = ("Wrong topping", "wrong-topping", "Missing topping", "missing-topping")
# Cancellation statuses of the near-pickup report.
PICKUP_CANCEL_STATUSES = ("64 - customer cancelled - vendor informed", "631 - Logistics Cancellation")
LOGISTICS_CANCELLATION = "631 - Logistics Cancellation"
CUSTOMER_CANCELLATION = "64 - customer cancelled - vendor informed"
# Contact reasons that point to an unreachable customer or a wrong address.
REACHABILITY_REASONS = ("Unable to contact", "Address change", "Wrong address/pinpoint")
# Contact reason of a delivered order that never arrived.
NOT_RECEIVED_REASON = "Order marked as delivered but didn't receive"
# Lateness complaint reasons (any reason containing "delay" also counts).
LATENESS_REASONS = (
    "Complain about late order", "Request: order will take longer than expected",
    "Request: order is late, does not want to wait", "Moderate delay", "Delayed delivery",
    "Severe delay",
)
# Host that serves chat attachments.
ATTACHMENT_HOST = "files.example.test"

# Contact-latency buckets: (upper bound in seconds, inclusive, label) in
# display order; anything above the last bound, or unknown, is "> 24hr".
LATENCY_BUCKETS = (
    (299, "< 5 mins"),
    (600, "5min-10min"),
    (1800, "10min-30min"),
    (3600, "30min-60min"),
    (10800, "1hr - 3hr"),
    (21600, "3hr - 6hr"),
    (43200, "6hr - 12hr"),
    (86400, "12hr - 24hr"),
)
LATENCY_OVERFLOW = "> 24hr"

# Upper bounds, in minutes past the promise, of the lateness bands of the
# contact-rate report; each band includes its upper bound.
LATENESS_BANDS = (10, 20, 40)

# Lateness thresholds, in minutes past the promise, of the zone and hour
# delay profile; a leg counts when strictly above a threshold.
LATE_LEG_THRESHOLDS = (20, 40)
