-- DuckDB divides in floating point; the factor 1 + 1e-14 keeps an exact half cent rounding up.
WITH padded AS (
    SELECT *, if(len(order_items) > 0, order_items, [NULL]) AS items FROM completed_orders
), unnested AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS line_no FROM padded
), lines AS (
    SELECT *, item.value_euro AS eur, item.value_lc AS lc FROM unnested
)
SELECT order_id, line_no, global_entity_id, order_date, warehouse_id, analytical_customer_id,
    item.sku, item.quantity_sold,
    (item.quantity_returned > 0) IS TRUE AS is_returned,
    (is_cancelled = false AND order_status = 'sent'
        AND item.quantity_ordered <> item.quantity_delivered) IS TRUE AS is_partial,
    eur.total_amt_paid_net_eur::DECIMAL(20, 2) AS net_sales_eur,
    eur.amt_cogs_eur::DECIMAL(20, 2) AS cogs_eur,
    coalesce(eur.supplier_funded_eur, 0)::DECIMAL(20, 2) AS funding_eur,
    if(eur.unit_discount_eur > 0, net_sales_eur, 0) AS promo_sales_eur,
    (eur.unit_price_paid_eur * item.quantity_ordered)::DECIMAL(20, 2) AS amount_ordered_eur,
    (eur.unit_price_paid_eur * item.quantity_delivered)::DECIMAL(20, 2) AS amount_delivered_eur,
    (eur.unit_price_paid_eur * item.quantity_sold)::DECIMAL(20, 2) AS amount_sold_eur,
    (eur.unit_cost_eur * item.quantity_ordered)::DECIMAL(20, 2) AS cogs_ordered_eur,
    (eur.unit_cost_eur * item.quantity_delivered)::DECIMAL(20, 2) AS cogs_delivered_eur,
    if(eur.unit_price_paid_eur > 0,
        amount_sold_eur * net_sales_eur / nullif(eur.total_amt_paid_eur, 0), 0) AS sold_net_eur,
    coalesce(eur.unit_discount_eur * item.quantity_sold, 0)
        / nullif(eur.total_amt_paid_eur / nullif(net_sales_eur, 0), 0) AS discount_eur,
    round((amount_sold_eur - sold_net_eur) * (1 + 1e-14), 2)::DECIMAL(20, 2) AS vat_amount_eur,
    if(net_sales_eur = 0, 0, round((eur.total_amt_paid_eur - net_sales_eur)
        / net_sales_eur * (1 + 1e-14), 2))::DECIMAL(20, 2) AS vat_pct_eur,
    lc.total_amt_paid_net_lc::DECIMAL(20, 2) AS net_sales_lc,
    lc.amt_cogs_lc::DECIMAL(20, 2) AS cogs_lc,
    coalesce(lc.supplier_funded_lc, 0)::DECIMAL(20, 2) AS funding_lc,
    if(lc.unit_discount_lc > 0, net_sales_lc, 0) AS promo_sales_lc,
    (lc.unit_price_paid_lc * item.quantity_ordered)::DECIMAL(20, 2) AS amount_ordered_lc,
    (lc.unit_price_paid_lc * item.quantity_delivered)::DECIMAL(20, 2) AS amount_delivered_lc,
    (lc.unit_price_paid_lc * item.quantity_sold)::DECIMAL(20, 2) AS amount_sold_lc,
    (lc.unit_cost_lc * item.quantity_ordered)::DECIMAL(20, 2) AS cogs_ordered_lc,
    (lc.unit_cost_lc * item.quantity_delivered)::DECIMAL(20, 2) AS cogs_delivered_lc,
    if(lc.unit_price_paid_lc > 0,
        amount_sold_lc * net_sales_lc / nullif(lc.total_amt_paid_lc, 0), 0) AS sold_net_lc,
    coalesce(lc.unit_discount_lc * item.quantity_sold, 0)
        / nullif(lc.total_amt_paid_lc / nullif(net_sales_lc, 0), 0) AS discount_lc,
    round((amount_sold_lc - sold_net_lc) * (1 + 1e-14), 2)::DECIMAL(20, 2) AS vat_amount_lc,
    if(net_sales_lc = 0, 0, round((lc.total_amt_paid_lc - net_sales_lc)
        / net_sales_lc * (1 + 1e-14), 2))::DECIMAL(20, 2) AS vat_pct_lc
FROM lines
