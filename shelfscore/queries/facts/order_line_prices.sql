-- DuckDB divides in floating point; the factor 1 + 1e-14 keeps an exact half cent rounding up.
WITH padded AS (
    SELECT *, if(len(order_items) > 0, order_items, [NULL]) AS items FROM completed_orders
), unnested AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS line_no FROM padded
), lines AS (
    SELECT *, item.value_euro AS eur, item.value_lc AS lc FROM unnested
)
SELECT order_id, line_no, global_entity_id, country_code, currency_code, order_date,
    warehouse_id, platform_vendor_id, order_status, payment_method,
    item.sku, item.quantity_ordered, item.quantity_delivered, item.quantity_returned,
    item.quantity_sold, item.pickup_issue,
    eur.unit_price_listed_eur::DECIMAL(20, 2) AS unit_price_listed_eur,
    eur.unit_price_paid_eur::DECIMAL(20, 2) AS unit_price_paid_eur,
    eur.unit_discount_eur::DECIMAL(20, 2) AS unit_discount_eur,
    eur.unit_cost_eur::DECIMAL(20, 2) AS unit_cost_eur,
    eur.total_amt_paid_eur::DECIMAL(20, 2) AS total_amt_paid_eur,
    round(unit_price_paid_eur * (total_amt_paid_eur - eur.total_amt_paid_net_eur)
        / nullif(total_amt_paid_eur, 0) * (1 + 1e-14), 2)::DECIMAL(20, 2) AS vat_unit_eur,
    lc.unit_price_listed_lc::DECIMAL(20, 2) AS unit_price_listed_lc,
    lc.unit_price_paid_lc::DECIMAL(20, 2) AS unit_price_paid_lc,
    lc.unit_discount_lc::DECIMAL(20, 2) AS unit_discount_lc,
    lc.unit_cost_lc::DECIMAL(20, 2) AS unit_cost_lc,
    lc.total_amt_paid_lc::DECIMAL(20, 2) AS total_amt_paid_lc,
    round(unit_price_paid_lc * (total_amt_paid_lc - lc.total_amt_paid_net_lc)
        / nullif(total_amt_paid_lc, 0) * (1 + 1e-14), 2)::DECIMAL(20, 2) AS vat_unit_lc
FROM lines
