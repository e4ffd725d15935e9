"""Explicit schemas of the warehouse tables.

Reading with a declared schema keeps reports stable when upstream files
gain columns, and lets the Parquet reader prune nested fields.  ``timestamp``
columns are UTC instants; ``timestamp_ntz`` columns are local wall clocks.
"""

SCHEMAS: dict[str, str] = {
    "markets": (
        "global_entity_id string, name string, management_entity string, "
        "country_code string, timezone string, distance_threshold_km double"),
    "platform_orders": (
        "id bigint, global_entity_id string, uuid string, code string, customer_uuid string, "
        "created_date_utc date, ordered_at_utc timestamp_ntz, ordered_at_date_local date, "
        "status_name string, status_updated_at_local timestamp_ntz, "
        "payment_type struct<code_type:string>, is_gross_order boolean, is_valid_order boolean, "
        "is_failed_order boolean, is_own_delivery boolean, is_subscriber_order boolean, "
        "is_subscription_benefit_order boolean, is_corporate_order boolean, "
        "business_type_apac string, initial_gfv_local double, "
        "helpcenter_events array<struct<created_date:date>>, "
        "basket_updates array<struct<created_at_utc:timestamp>>"),
    "order_facts": (
        "order_code string, order_date date, customer_code string, vendor_code string, "
        "vendor_name string, vertical_type string, business_type_apac string, status_code bigint, "
        "status_name string, decline_reason_title string, payment_type_title string, "
        "is_gross_order boolean, is_subscriber_order boolean, is_online_payment boolean, "
        "gfv_gross_local double, gmv_gross_local double, total_value_local double, "
        "order_delivered_at_local timestamp_ntz"),
    "order_items": "order_code string, order_date_local date, sku string",
    "logistics_orders": (
        "platform_order_code string, entity struct<id:string>, country_code string, zone_id bigint, "
        "timezone string, created_date date, created_at timestamp, order_status string, "
        "is_preorder boolean, vendor struct<vertical_type:string>, "
        "timings struct<actual_delivery_time:bigint, promised_delivery_time:bigint>, "
        "deliveries array<struct<is_primary:boolean, stacked_deliveries:bigint, "
        "delivery_distance:double, rider_picked_up_at:timestamp, rider_dropped_off_at:timestamp, "
        "timings:struct<actual_delivery_time:bigint>>>"),
    "contacts": (
        "contact_id string, global_entity_id string, order_id string, stakeholder string, "
        "stakeholder_id string, created_date date, creation_timestamp timestamp, vertical string, "
        "contact_reason_l3 string, local_contact_reason string"),
    "refund_events": (
        "event_id string, global_entity_id string, order_code string, customer_code string, "
        "event_type string, created_date date, created_date_local date, order_date_local date, "
        "vertical string, refund_value_local double, comp_value_local double, "
        "is_pdc_refunded_or_compensated boolean, is_pdc_refunded boolean, "
        "is_reactive_comp boolean, is_compensated boolean, experiment_name string, "
        "experiment_id string"),
    "refund_reasons": "event_id string, refund_reason string",
    "csat_responses": (
        "ticket_id string, global_entity_id string, pd_order_code string, "
        "response_date_local date, created_date_local date, created_date_utc date, ccr3 string, "
        "csat_score bigint, customer_comments string"),
    "claim_intents": (
        "claim_id string, global_entity_id string, order_id string, customer_id string, "
        "created_date date, created_date_localtime date, contact_reason_l1 string, "
        "exploit_status string, claim_attempts array<struct<filter_results:"
        "array<struct<filter_result:string, filter_color:string>>>>"),
    "order_ratings": (
        "global_entity_id string, is_active boolean, order_date date, rating_date date, "
        "order_id string, vendor_code string, vendor_name string, chain_code string, "
        "chain_name string, business_type_apac string, expedition_type string, avg_rating double, "
        "restaurant_food_rating bigint, vendor_delivery_rating bigint, quality_rating bigint, "
        "service_rating bigint, rider_rating bigint, packaging_rating bigint, status_code bigint, "
        "rating_comments string"),
    "chats": (
        "chat_id string, global_entity_id string, order_id string, created_date date, "
        "contact_reason_l3 string, content string, message_history array<struct<content:string>>"),
    "customer_profiles": (
        "code string, global_entity_id string, uuid string, name string, "
        "mobile_country_code string, mobile_number string, first_order_all_at_utc timestamp_ntz, "
        "is_labelled boolean, is_genuine boolean, "
        "snapshots array<struct<snapshot_date_utc:date, associated_customer_count:bigint>>"),
}
