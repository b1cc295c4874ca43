"""Price coverage gaps: clicked parts with no current price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.keys import PART_KEY
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage
from quoteladder.pricing.current import has_current_price
from quoteladder.pricing.tables import PriceTables


def find_unpriced_demand(totals: DataFrame, tables: PriceTables) -> DataFrame:
    """Return clicked parts with no current price and the reason each left the pricing pipeline."""
    is_priced = (F.col("round") == F.lit(tables.latest_round)) & has_current_price()
    step = F.max(F.when(is_priced, 3).otherwise(2)).alias("step")
    accepted = stage(tables.reasonable.groupBy(*PART_KEY).agg(step))
    priced = accepted.filter("step = 3").select(*PART_KEY)
    quoted = tables.normalized.selectExpr("part_no", "1 AS step")
    steps = quoted.union(accepted.select("part_no", "step"))
    max_steps = steps.groupBy(F.col("part_no").alias("tidy")).agg(
        F.max("step").alias("step")
    )
    priced_lookup = priced.selectExpr(
        "part_no AS tidy", "manufacturer", "true AS priced_if_tidied"
    )

    unpriced = skew_join(totals, priced, PART_KEY, "anti")
    unpriced = unpriced.withColumn("tidy", F.upper(F.trim("part_no")))
    unpriced = skew_join(unpriced, priced_lookup, ["tidy", "manufacturer"], "left")
    return skew_join(unpriced, max_steps, ["tidy"], "left").selectExpr(
        *(*PART_KEY, "click_count"),
        """CASE WHEN part_no IS NULL OR manufacturer IS NULL THEN 'missing_key'
                WHEN priced_if_tidied THEN 'spelling'
                WHEN step = 3 THEN 'other_manufacturer'
                WHEN step = 2 THEN 'not_current'
                WHEN step = 1 THEN 'screened_out'
                ELSE 'not_quoted' END AS reason""",
    )
