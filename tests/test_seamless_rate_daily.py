"""Daily and first-order seamless rates equal aggregations of the fact table's independent statement."""

from cxlens import jobs
from cxlens.reference_sql import reference_sql
from tests.compare import duck, duck_rows, spark_rows


def _daily_sql() -> str:
    return f"""
    WITH per_order AS (
        SELECT global_entity_id, order_code, min(ordered_at_date_local) AS date,
               max(vertical_type) AS vertical_type, max(payment_type_code_type) AS payment_type_code_type,
               bool_and(is_seamless_order) AS seamless
        FROM ({reference_sql("seamless_delivery")}) facts
        GROUP BY 1, 2
    )
    SELECT global_entity_id, date, vertical_type, payment_type_code_type,
           COUNT(*) AS orders, COUNT(*) FILTER (WHERE seamless) AS seamless_orders,
           (COUNT(*) FILTER (WHERE seamless))::DOUBLE / COUNT(*) AS seamless_rate
    FROM per_order
    GROUP BY 1, 2, 3, 4
    """


def test_daily_rate_matches_the_fact_table_statement(spark, sf001):
    got = spark_rows(jobs.seamless_rate_daily(spark, sf001))
    assert got == duck_rows(duck(sf001), _daily_sql())
    assert len(got) > 0


def test_daily_rate_on_tables_with_nulls_and_copies(spark, odd):
    assert spark_rows(jobs.seamless_rate_daily(spark, odd)) == duck_rows(duck(odd), _daily_sql())


def _gap_sql() -> str:
    return f"""
    WITH per_order AS (
        SELECT global_entity_id, order_code,
               CAST(date_trunc('week', min(ordered_at_date_local)) AS DATE) AS week_start,
               bool_or(is_new_customers) AS first, bool_and(is_seamless_order) AS seamless
        FROM ({reference_sql("seamless_delivery")}) facts
        GROUP BY 1, 2
    ), counts AS (
        SELECT global_entity_id, week_start,
               COUNT(*) FILTER (WHERE first) AS first_orders,
               COUNT(*) FILTER (WHERE first AND seamless) AS first_seamless,
               COUNT(*) FILTER (WHERE NOT first) AS repeat_orders,
               COUNT(*) FILTER (WHERE NOT first AND seamless) AS repeat_seamless
        FROM per_order GROUP BY 1, 2
    )
    SELECT global_entity_id, week_start, first_orders,
           first_seamless::DOUBLE / nullif(first_orders, 0) AS first_order_seamless_rate,
           repeat_orders, repeat_seamless::DOUBLE / nullif(repeat_orders, 0) AS repeat_order_seamless_rate,
           first_seamless::DOUBLE / nullif(first_orders, 0)
               - repeat_seamless::DOUBLE / nullif(repeat_orders, 0) AS seamless_gap
    FROM counts
    """


def test_first_order_gap_matches_the_fact_table_statement(spark, sf001):
    got = spark_rows(jobs.first_order_seamless_gap(spark, sf001))
    assert got == duck_rows(duck(sf001), _gap_sql())
    assert any(r[2] > 0 for r in got)


def test_first_order_gap_on_tables_with_nulls_and_copies(spark, odd):
    assert spark_rows(jobs.first_order_seamless_gap(spark, odd)) == duck_rows(duck(odd), _gap_sql())
