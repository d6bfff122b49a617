SELECT global_entity_id, time_granularity, time_period, division_type,
    quantile_cont(net_profit_lc::DOUBLE, 0.15) AS net_profit_lc_p15,
    quantile_cont(net_profit_lc::DOUBLE, 0.95) AS net_profit_lc_p95,
    quantile_cont(abv_lc, 0.15) AS abv_lc_p15,
    quantile_cont(abv_lc, 0.95) AS abv_lc_p95,
    quantile_cont(frequency, 0.15) AS frequency_p15,
    quantile_cont(frequency, 0.95) AS frequency_p95,
    quantile_cont(penetration, 0.15) AS penetration_p15,
    quantile_cont(penetration, 0.95) AS penetration_p95
FROM supplier_segmentation WHERE is_eligible GROUP BY ALL
