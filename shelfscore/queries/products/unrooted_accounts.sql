-- Each dropped account's chain of parents, followed until it stops or would repeat an account.
WITH RECURSIVE chains AS (
    SELECT account_id, global_entity_id, [account_id] AS path, parent_account_id AS next_id
    FROM supplier_accounts ANTI JOIN supplier_hierarchy USING (account_id)
    UNION ALL
    SELECT c.account_id, c.global_entity_id, list_append(path, next_id), parent.parent_account_id
    FROM chains c
    JOIN supplier_accounts parent
        ON parent.account_id = next_id AND parent.global_entity_id = c.global_entity_id
    WHERE NOT list_contains(path, next_id)
), whole AS (
    SELECT *, list_position(path, next_id) AS cycle_start FROM chains
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY account_id)
), explained AS (
    SELECT account_id,
        CASE WHEN cycle_start > 0 THEN 'cycle'
            WHEN next_id IN (SELECT account_id FROM supplier_accounts) THEN 'other_market'
            ELSE 'missing_parent' END AS cause,
        if(cycle_start > 0, list_min(path[cycle_start:]), path[-1]) AS break_account_id,
        (if(cycle_start > 0, cycle_start, len(path)) - 1)::INT AS links_to_break
    FROM whole
)
SELECT account_id, global_entity_id, supplier_id, supplier_name, parent_account_id,
    cause, break_account_id, links_to_break,
    count(*) OVER (PARTITION BY break_account_id) AS affected_accounts,
    supplier_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM supplier_hierarchy h
        WHERE h.global_entity_id = a.global_entity_id AND h.supplier_id = a.supplier_id
    ) AS supplier_lost
FROM supplier_accounts a JOIN explained USING (account_id)
