WITH codes(days, terms) AS (VALUES
    (0, ['Pay immediately (Z000)']),
    (1, ['Pay immediately w/o deduction (0001)', '0001']),
    (7, ['0002', '0018', '0019']),
    (10, ['0003', '0020', '0021', '0022']),
    (14, ['0004', 'Z114']),
    (15, ['Z115']),
    (20, ['Two equal instalments (A020)']),
    (21, ['0032']),
    (28, ['0034']),
    (30, ['0005', '0023', '0025', '0026', '0028', '0030', 'Z130']),
    (45, ['0006', '0033']),
    (60, ['0007', '0024', '0027', '0029', '0031', '0035']),
    (365, ['0017'])
)
SELECT account_id, global_entity_id, supplier_id, payment_term,
    CASE WHEN days IS NOT NULL THEN days
        WHEN regexp_full_match(payment_term, '00(0[89]|1[0-6])') THEN (payment_term::INT - 5) * 30
        WHEN contains(payment_term, 'days')
            THEN try_cast(regexp_extract(payment_term, '[0-9]+') AS INT)
        WHEN contains(payment_term, 'End Of Month') OR contains(payment_term, 'from Invoice Date')
            THEN try_cast(regexp_extract(payment_term, '([0-9]+) Days', 1) AS INT)
        WHEN regexp_full_match(payment_term, 'Days_[0-9]+_End_Of_Month|[A-Z][A-Z]?[0-9]+')
            THEN try_cast(regexp_extract(payment_term, '[0-9]+') AS INT)
    END AS payment_days
FROM supplier_accounts LEFT JOIN codes ON list_contains(terms, payment_term)
