"""Column expressions for the free-text fields of a quote."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSPECIFIED = "Unspecified"

# Placeholder strings the scrapers emit for a missing attribute, in addition to SQL NULL.
MISSING_MARKERS = ("null", "")

# Stock regions, in order of precedence when a stock note mentions several.
REGIONS = ("Americas", "Europe", "Asia")

# Item key format: the columns in order, each mapped to the prefix for its value.
ITEM_KEY_LABELS = {
    "distributor": "distributor",
    "distributor_item_no": "din=",
    "package_type": "package=",
    "custom_date_code": "custom_dateCode=",
    "date_code": "dateCode=",
    "min_quantity": "minQty=",
    "package_multiple": "multiple=",
}
ITEM_KEY_SEPARATOR = "|"


def or_unspecified(column: str) -> Column:
    """Replace missing strings with 'Unspecified'. Matching is case-sensitive and does not trim."""
    return F.expr(
        f"if(`{column}` NOT IN {MISSING_MARKERS}, `{column}`, '{UNSPECIFIED}')"
    )


def stock_region(column: str) -> Column:
    """Extract the region from a stock note column, defaulting to 'Unspecified'."""
    note = f"lower(`{column}`)"
    cases = (
        f"WHEN contains({note}, '{name.lower()}') THEN '{name}'" for name in REGIONS
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE '{UNSPECIFIED}' END")


def item_key() -> Column:
    """Build a human-readable key for a distributor's item from its non-null raw attributes."""
    fields = (
        f"'{label}' || string({column})" for column, label in ITEM_KEY_LABELS.items()
    )
    return F.expr(f"concat_ws('{ITEM_KEY_SEPARATOR}', {', '.join(fields)})")


def normalize_part_number(part_no: Column | str) -> Column:
    """Trim and uppercase a part number; return null if the result is empty."""
    return F.nullif(F.upper(F.trim(part_no)), F.lit(""))


def part_family(part_no: Column | str) -> Column:
    """Extract a part number's alphabetic prefix, which manufacturers use for a product line."""
    return F.regexp_extract(part_no, r"^\p{L}*", 0)
