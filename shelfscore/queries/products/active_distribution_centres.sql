-- The distribution centres that have no storefronts, or one that has not been migrated.
SELECT warehouse_id FROM warehouses
WHERE is_distribution_center AND (platform_vendors IS NULL OR len(platform_vendors) = 0
    OR list_contains([v.migrated_at_utc IS NULL FOR v IN platform_vendors], true))
