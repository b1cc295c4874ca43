"""Build the price sheet and price-quantity curves used to plot a sample of popular parts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.keys import ITEM_KEY, ITEM_ATTRIBUTES, PART_KEY, TERM_COLUMNS
from quoteladder.operators.joins import skew_join
from quoteladder.operators.running import with_row_number
from quoteladder.operators.staging import stage
from quoteladder.policy import PricePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.schemas import RANGE_STATISTICS, schema_of

SHEET_SCHEMA = schema_of(
    *(*PART_KEY, "region", "distributor", *ITEM_ATTRIBUTES, "item_key", "quantity"),
    *("click_count", "round", *TERM_COLUMNS, "max_call_price", "price"),
    *("number_of_carrier", "number_of_mfr", *RANGE_STATISTICS),
)


def carrier_counts(prices: DataFrame, *aggregates: Column) -> DataFrame:
    """Count distinct distributors and manufacturers per part number."""
    return prices.groupBy("part_no").agg(
        F.count_distinct("distributor").alias("number_of_carrier"),
        F.count_distinct("manufacturer").alias("number_of_mfr"),
        *aggregates,
    )


def build_price_sheet(
    current: DataFrame, ranges: DataFrame, sample: DataFrame
) -> DataFrame:
    """Join the sampled parts' current prices with their historical ranges and carrier counts.

    The sample's join keys are matched without normalization. Parts with a null click count get no
    range. Both price tables are filtered to the sample first, so only matching rows are shuffled.
    """
    sample = sample.select(*PART_KEY, "click_count").distinct()
    carriers = carrier_counts(
        skew_join(current, sample.select("part_no"), ["part_no"], "semi")
    )
    parts_with_click_count = sample.filter("click_count IS NOT NULL").select(*PART_KEY)
    sample_ranges = skew_join(ranges, parts_with_click_count, PART_KEY, "semi")

    sheet = skew_join(current, sample, PART_KEY)
    sheet = skew_join(sheet, carriers, ["part_no"], "left")
    return skew_join(sheet, sample_ranges, [*ITEM_KEY, "quantity"], "left").selectExpr(
        *SHEET_SCHEMA.names
    )


def build_sheet_from_raw(
    raw: DataFrame, sample: DataFrame, policy: PricePolicy
) -> DataFrame:
    """Build the price sheet directly from raw quotes, pricing only the sampled parts."""
    sample = stage(sample)
    rating = PriceTables(raw, policy, parts=sample).rate_once()
    return build_price_sheet(stage(rating.current_prices), rating.price_range, sample)


def build_price_curves(sheet: DataFrame) -> DataFrame:
    """Build one curve per part and distributor: minimum price and historical range by quantity."""
    curve_keys = [*PART_KEY, "distributor"]
    points = sheet.groupBy(*curve_keys, "quantity").agg(
        F.min("price").alias("price"),
        F.min("min_price").alias("band_low"),
        F.max("max_price").alias("band_high"),
        F.count_distinct("item_key").alias("n_items"),
    )
    return with_row_number(
        stage(points), curve_keys, ["quantity"], "point_no"
    ).selectExpr(
        *curve_keys,
        "quantity",
        "int(point_no) AS point_no",
        "price",
        "band_low",
        "band_high",
        "n_items",
    )
