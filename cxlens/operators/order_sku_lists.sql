-- SKUs per order with item dates on or after 2024-02-24, sorted and joined.
SELECT order_code, string_agg(sku, ', ' ORDER BY sku) AS sku, count(*) AS sku_count
FROM order_items
WHERE order_date_local >= DATE '2024-02-24'
GROUP BY order_code
