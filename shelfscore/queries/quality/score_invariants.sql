WITH numbered AS (
    SELECT global_entity_id, time_granularity, total_score, net_sales_eur,
        row_number() OVER (PARTITION BY global_entity_id, time_granularity, time_period,
            division_type, supplier_level, brand_sup, entity_key) AS copy_no
    FROM supplier_scoring JOIN supplier_ratios USING (
        global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key)
), markets AS (
    SELECT global_entity_id, time_granularity, count(*) AS scored_rows,
        count(*) FILTER (copy_no = 2) AS repeated_keys,
        count(*) FILTER (total_score IS NULL) AS null_scores,
        count(*) FILTER (round(total_score, 6) NOT BETWEEN 0 AND 100) AS out_of_range,
        min(total_score) AS min_score, max(total_score) AS max_score,
        avg(total_score) AS mean_score,
        sum(total_score * net_sales_eur) / sum(net_sales_eur) FILTER (total_score IS NOT NULL)
            AS weighted_score
    FROM numbered GROUP BY ALL
)
SELECT *, repeated_keys = 0 AND null_scores = 0 AND out_of_range = 0 AS passed FROM markets
