"""Composite keys and column groups shared across the library."""

# Identifies a component from a specific manufacturer.
PART_KEY = ("part_no", "manufacturer")

# Groups comparable quotes: one part in one region and half-month.
MARKET_KEY = ("region", "round", *PART_KEY)

# Identifies a distinct price ladder quoted by a distributor in a market.
CALL_KEY = (*MARKET_KEY, "distributor", "tiers")

# Identifies a distributor's offer across scrapes.
OFFER_KEY = (*PART_KEY, "distributor", "region", "item_key")

ITEM_ATTRIBUTES = (
    "package_type",
    "custom_date_code",
    "date_code",
    "distributor_item_no",
)

# The offer key plus the item attribute columns, as used in the price tables.
ITEM_KEY = (
    "region",
    "distributor",
    "manufacturer",
    "part_no",
    *ITEM_ATTRIBUTES,
    "item_key",
)

# Order quantity constraints.
TERM_COLUMNS = ("min_quantity", "package_multiple", "stock")

# The two-level product category hierarchy.
CATEGORY_KEY = ("part_class", "part_category")
