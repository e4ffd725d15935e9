"""Every report with a reference statement returns exactly the same rows."""

import pytest

from cxlens import jobs
from cxlens.reference_sql import available, reference_sql
from tests.compare import duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    got = spark_rows(df)
    want = duck_rows(con, reference_sql(name))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", available())
def test_odd_rows_match_reference(spark, odd, name):
    """Nulls, repeated rows and repeated keys give the same answer too."""
    con = duck(odd)
    got = spark_rows(getattr(jobs, name)(spark, odd))
    want = duck_rows(con, reference_sql(name))
    assert got == want


def test_reports_are_not_empty(spark, sf0001):
    """The main reports return rows on the smallest tables."""
    for name in ["monthly_gross_orders", "contact_latency_histogram", "seamless_delivery",
                 "valid_orders", "leg_delays", "refund_shares"]:
        assert getattr(jobs, name)(spark, sf0001).limit(1).count() == 1, name
