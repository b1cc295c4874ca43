"""Schemas of the input tables and of the tables that the jobs write.

Each column name has one type throughout the library, so a schema is defined by a list of names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quoteladder.keys import CATEGORY_KEY, ITEM_KEY, PART_KEY, TERM_COLUMNS

LADDER_TYPE = ArrayType(
    StructType().add("quantity", LongType()).add("price", DoubleType())
)

_COLUMNS_BY_TYPE = {
    StringType(): """
        part_no quoted_part_no manufacturer distributor region stock_indicator item_key buy_url
        distributor_item_no package_type custom_date_code date_code website part_class
        part_category sales_channel home_area body verdict direction""",
    LongType(): """
        quote_id first_quote_id log_id request_id list_id response_id quantity min_quantity
        package_multiple stock n_calls n_clicks click_count number_of_carrier number_of_mfr""",
    IntegerType(): "round place version_no wait_days",
    DoubleType(): """
        price min_price max_price q1_price q3_price median_price mean_price std_price base_price
        median_call_price max_call_price median_part_price ratio max_ratio previous_price
        price_ratio""",
    DateType(): "quote_date load_date click_date request_date window_start valid_from valid_to",
    TimestampNTZType(): "loaded_at clicked_at requested_at",
    LADDER_TYPE: "tiers",
}
_COLUMN_TYPES = {
    name: dtype for dtype, names in _COLUMNS_BY_TYPE.items() for name in names.split()
}


def schema_of(*names: str, **type_overrides: DataType) -> StructType:
    """Build a schema from column names. Keyword arguments add or override column types."""
    types = _COLUMN_TYPES | type_overrides
    return StructType([StructField(name, types[name]) for name in names])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` listing every schema column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise ValueError("; ".join(errors))


SCRAPED_FIELDS = (
    "stock_indicator",
    "distributor_item_no",
    "package_type",
    "custom_date_code",
    "date_code",
    *TERM_COLUMNS,
    "buy_url",
    "tiers",
)
RANGE_STATISTICS = (
    "min_price",
    "max_price",
    "q1_price",
    "q3_price",
    "median_price",
    "mean_price",
    "std_price",
)

RAW_QUOTES = schema_of(
    *("quote_id", "loaded_at", "quote_date"),
    *("part_no", "quoted_part_no", "manufacturer", "distributor"),
    *SCRAPED_FIELDS,
    quote_date=StringType(),
)
CLICK_LOG = schema_of(
    "log_id", "clicked_at", "loaded_at", "website", *PART_KEY, *CATEGORY_KEY, "n_clicks"
)
PRICE_REQUESTS = schema_of(
    "request_id", "list_id", "requested_at", *PART_KEY, "quantity"
)
SCRAPE_RESPONSES = schema_of("response_id", "loaded_at", "body")
DISTRIBUTORS = schema_of("distributor", "sales_channel", "home_area")

CLEAN_QUOTES = schema_of(
    "quote_id", "quote_date", "round", *ITEM_KEY, *TERM_COLUMNS, "tiers"
)
CURRENT_PRICES = schema_of(
    *ITEM_KEY, "round", *TERM_COLUMNS, "max_call_price", "price", "quantity"
)
PRICE_RANGE = schema_of(*ITEM_KEY, "quantity", *RANGE_STATISTICS)
TOP_CLICK_PARTS = schema_of(*PART_KEY, "click_count")
CATEGORY_SAMPLE = schema_of(*CATEGORY_KEY, "part_no", "log_id")
