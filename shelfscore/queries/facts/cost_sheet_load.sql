WITH parsed AS (
    SELECT cost_period, trim(country, ' ') AS country_name,
        try_strptime(regexp_extract(trim(cost_period, ' '), '^[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}$'),
            '%d/%m/%Y')::DATE AS cost_month,
        try_cast(regexp_extract(replace(trim(cost_local_currency, ' '), ',', ''),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS cost_lc,
        try_cast(regexp_extract(replace(trim(cost_euro, ' '), ',', ''),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS cost_eur
    FROM dc_cost_sheet
)
SELECT *, cost_month IS NOT NULL AND cost_lc IS NOT NULL AND cost_eur IS NOT NULL AS is_valid
FROM parsed
