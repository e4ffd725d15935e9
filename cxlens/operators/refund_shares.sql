-- Each refund beside every order row of its order, as a share of the order's value.
SELECT e.event_id, e.order_code, e.refund_value_local, o.gfv_gross_local, o.gmv_gross_local,
       e.refund_value_local / nullif(o.gfv_gross_local, 0) * 100 AS refund_percentage,
       round(e.refund_value_local / nullif(o.gmv_gross_local, 0) * 10000, 0) / 10000 + 0.0 AS refund_ratio
FROM refund_events e JOIN order_facts o ON e.order_code = o.order_code
WHERE e.event_type = 'refund'
