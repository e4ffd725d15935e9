"""Zone and hour delay profile: threshold edges, primary legs only, local hours."""

import datetime as dt

from pyspark.sql import Row

from cxlens.plans.delivery import zone_hour_delay_profile
from cxlens.sources import Tables

SCHEMA = ("platform_order_code string, entity struct<id string>, zone_id bigint, timezone string, "
          "created_at timestamp, timings struct<promised_delivery_time bigint>, "
          "deliveries array<struct<is_primary boolean, timings struct<actual_delivery_time bigint>>>")


def _order(code, created, late_minutes, primary=True):
    legs = [Row(is_primary=p, timings=Row(actual_delivery_time=None if m is None else 1800 + int(m * 60)))
            for p, m in zip(primary if isinstance(primary, list) else [primary], late_minutes)]
    return Row(platform_order_code=code, entity=Row(id="M1"), zone_id=7, timezone="Asia/Dhaka",
               created_at=created, timings=Row(promised_delivery_time=1800), deliveries=legs)


def test_counts_primary_legs_strictly_past_each_threshold(spark):
    utc_0830 = dt.datetime(2024, 3, 4, 8, 30)  # 14:30 in Dhaka (UTC+6)
    rows = [_order("a", utc_0830, [20.0]), _order("b", utc_0830, [20.5]), _order("c", utc_0830, [41.0]),
            _order("d", utc_0830, [60.0, 60.0], primary=[False, None]), _order("e", utc_0830, [None])]
    df = zone_hour_delay_profile(Tables.of(spark, logistics_orders=spark.createDataFrame(rows, SCHEMA)))
    got = [tuple(r) for r in df.collect()]
    assert got == [("M1", 7, 14, 3, 2, 1, 2 / 3, 1 / 3)]
