WITH former AS (
    SELECT *, round(40 * abv_score / 30 + frequency_score + 30 * penetration_score / 40, 6) >= 40
        AS was_productive
    FROM sizeable_principals
), moves AS (
    SELECT global_entity_id, time_period, net_profit_lc AS profit, segment AS to_segment,
        if(importance_score > 15, if(was_productive, 'Key Accounts', 'Standard'),
            if(was_productive, 'Niche', 'Long Tail')) AS from_segment
    FROM former
), months AS (
    SELECT global_entity_id, time_period, count(*) AS suppliers,
        sum(if(to_segment = 'Key Accounts', profit, 0))
            - sum(if(from_segment = 'Key Accounts', profit, 0)) AS gain
    FROM moves GROUP BY ALL
)
SELECT global_entity_id, time_period, from_segment, to_segment, count(*) AS supplier_count,
    100 * count(*) / any_value(suppliers) AS share_pct,
    sum(profit)::DECIMAL(20, 2) AS net_profit_lc,
    any_value(gain)::DECIMAL(20, 2) AS key_account_gain_lc
FROM moves JOIN months USING (global_entity_id, time_period)
GROUP BY ALL
