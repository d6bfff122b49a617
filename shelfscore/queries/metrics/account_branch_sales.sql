WITH RECURSIVE members AS (
    SELECT account_id, account_id AS member_id FROM supplier_hierarchy
    UNION ALL
    SELECT members.account_id, child.account_id
    FROM members JOIN supplier_hierarchy child ON child.parent_account_id = member_id
), sellers AS (
    SELECT global_entity_id, supplier_id, min(account_id) AS member_id
    FROM supplier_hierarchy GROUP BY ALL
), periods AS (
    SELECT DISTINCT month_start, time_granularity, time_period FROM month_keys WHERE in_scorecard
), totals AS (
    SELECT account_id, time_granularity, time_period,
        count(DISTINCT member_id) AS selling_accounts,
        coalesce(sum(net_sales_eur) FILTER (member_id = account_id), 0) AS own,
        coalesce(sum(net_sales_eur), 0) AS branch
    FROM financial_month_fact
    JOIN periods USING (month_start)
    JOIN sellers USING (global_entity_id, supplier_id)
    JOIN members USING (member_id)
    GROUP BY ALL
)
SELECT account_id, time_granularity, time_period,
    global_entity_id, supplier_id, parent_account_id, root_account_id,
    (SELECT count(*) - 1 FROM members m WHERE m.member_id = totals.account_id)::INT AS depth,
    (SELECT count(*) FROM members m WHERE m.account_id = totals.account_id) AS branch_accounts,
    selling_accounts,
    own::DECIMAL(20, 2) AS own_sales_eur,
    branch::DECIMAL(20, 2) AS branch_sales_eur
FROM totals JOIN supplier_hierarchy USING (account_id)
