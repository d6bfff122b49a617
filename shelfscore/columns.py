"""Column names and composite keys shared by every layer of the scorecard."""

UNKNOWN = "_unknown_"
MONEY_TYPE = "decimal(20,2)"
CURRENCIES = ("eur", "lc")

MARKET_COL = "global_entity_id"
COUNTRY_COL = "country_code"
SUPPLIER_KEY = (MARKET_COL, "supplier_id")
PRODUCT_KEY = (MARKET_COL, "sku")
PRODUCT_WAREHOUSE_KEY = (MARKET_COL, "sku", "warehouse_id")

CATEGORY_LEVELS = ("level_one", "level_two", "level_three")
FRONT_FACING_LEVELS = ("front_facing_level_one", "front_facing_level_two")

# SKU attributes that do not depend on where it is sold; DIMENSIONS adds the supplier columns.
PRODUCT_ATTRIBUTES = (
    "brand_owner_name",
    "brand_name",
    *CATEGORY_LEVELS,
    *FRONT_FACING_LEVELS,
)
DIMENSIONS = ("supplier_id", "principal_supplier_id", *PRODUCT_ATTRIBUTES)

MARKET_PERIOD_KEY = (MARKET_COL, "time_granularity", "time_period")
OWNER_LEVEL_KEY = ("division_type", "supplier_level", "brand_sup", "entity_key")

# The grain of every metric table: market, period, owner and one slice of the owner's product range.
SCORECARD_KEY = (*MARKET_PERIOD_KEY, *OWNER_LEVEL_KEY)
