"""Reports whose readers rely on the order of the rows."""

from cxlens import params
from cxlens.plans.delivery import seamless_delivery
from cxlens.sources import Tables


def test_sorted_deliveries_come_by_uuid_descending(spark, sf001):
    uuids = [r.uuid for r in seamless_delivery(Tables(spark, sf001), entity=params.HOME, sort=True).collect()]
    assert len(set(uuids)) > 100 and uuids == sorted(uuids, reverse=True)
