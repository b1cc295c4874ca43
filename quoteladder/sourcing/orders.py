"""Find the lowest-cost order for each request from the live offers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.functions.ladders import can_order, price_at
from quoteladder.functions.numbers import round_down, round_up
from quoteladder.operators.columns import with_columns_evaluated_once
from quoteladder.operators.joins import skew_join
from quoteladder.operators.ranges import ENDPOINT_COLUMNS, range_join
from quoteladder.operators.staging import stage
from quoteladder.pricing.tiers import sellable_quantity_ranges
from quoteladder.sourcing.matching import (
    MATCH_KEYS,
    REQUEST_KEYS,
    explode_match_keys,
    filter_valid_requests,
)


def best_offers(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return every request with its status and, if fulfillable, the offer with the lowest total cost."""
    valid_requests = filter_valid_requests(requests)
    best_orders = _cheapest_orders(*_stage_requests_and_ranges(valid_requests, offers))
    results = skew_join(
        valid_requests, best_orders, REQUEST_KEYS, "left", nulls_match=True
    ).selectExpr(
        "request_id", "if(best IS NULL, 'no_offer', 'priced') AS status", "best.*"
    )
    lines = requests.select("request_id", "list_id")
    return lines.join(results, "request_id", "left").fillna("invalid", ["status"])


def overbuy_savings(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the requests for which a larger order costs less in total than the best offer.

    Within a price tier, total cost increases with quantity, so only each tier's smallest order is
    a candidate. That order covers every requested quantity up to its size at a fixed cost.
    """
    valid_requests = filter_valid_requests(requests)
    distinct_requests, ranges = _stage_requests_and_ranges(valid_requests, offers)
    tier_orders = ranges.selectExpr(
        *(*MATCH_KEYS, "1L AS from_quantity", "first_order AS to_quantity"),
        """struct(first_order * offer.unit_price AS total_cost, offer.quote_id,
                  first_order AS order_quantity, distributor, offer.unit_price) AS larger""",
    )
    cheapest = F.min("larger").alias("larger")
    overbuys = (
        range_join(distinct_requests, tier_orders, MATCH_KEYS, [cheapest])
        .groupBy(*REQUEST_KEYS)
        .agg(cheapest)
    )
    compared = skew_join(
        _cheapest_orders(distinct_requests, ranges),
        overbuys,
        REQUEST_KEYS,
        nulls_match=True,
    )
    cheaper_overbuys = stage(compared.filter("larger.total_cost < best.total_cost"))
    return skew_join(
        valid_requests, cheaper_overbuys, REQUEST_KEYS, nulls_match=True
    ).selectExpr(
        *("request_id", "quantity", "larger.*"),
        "best.total_cost AS usual_cost",
        "best.total_cost - larger.total_cost AS saving",
    )


def line_costs(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each request's lowest ``cost`` at every distributor that can fulfill it.

    ``best_cost`` is the minimum across distributors; ``is_best`` flags the best offer's distributor.
    """
    valid_requests = filter_valid_requests(requests)
    costs = (
        _candidate_orders(
            *_stage_requests_and_ranges(valid_requests, offers), "distributor"
        )
        .groupBy(*REQUEST_KEYS, "distributor")
        .agg(F.expr("min(struct(total_cost, quote_id)) AS own"))
        .withColumn("best", F.min("own").over(Window.partitionBy(*REQUEST_KEYS)))
    )
    return skew_join(valid_requests, costs, REQUEST_KEYS, nulls_match=True).selectExpr(
        *("request_id", "list_id", "distributor"),
        *(
            "own.total_cost AS cost",
            "best.total_cost AS best_cost",
            "own = best AS is_best",
        ),
    )


def list_costs(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare each list's cost per distributor with the cheapest distributor mix for the same lines."""
    distributor_totals = (
        line_costs(requests, offers)
        .groupBy("list_id", "distributor")
        .agg(
            F.count("*").alias("n_covered"),
            F.sum("cost").alias("total_cost"),
            F.sum("best_cost").alias("best_mixed_cost"),
        )
    )
    line_counts = requests.groupBy("list_id").agg(F.count("*").alias("n_lines"))
    return distributor_totals.join(line_counts, "list_id").selectExpr(
        *(
            "list_id",
            "distributor",
            "n_lines",
            "n_covered",
            "total_cost",
            "best_mixed_cost",
        ),
        "n_covered = n_lines AS covers_all",
    )


def split_fills(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Split requests that no single distributor can fulfill across several, cheapest lot first.

    Each distributor contributes its largest lot. Lot ordering is independent of the request, so
    cumulative stock is computed once per part, over one row per distributor.
    """
    stock = F.col("stock")
    priced_lots = with_columns_evaluated_once(
        offers.filter(can_order(stock, F.col("min_quantity"), stock)),
        lot_price=price_at(F.col("tiers"), stock),
    ).filter("lot_price > 0")
    largest_lots = (
        explode_match_keys(priced_lots)
        .groupBy(*MATCH_KEYS, "distributor")
        .agg(
            F.expr(
                "min_by(struct(quote_id, stock, lot_price), struct(-stock, quote_id)) AS lot"
            )
        )
        .select(*MATCH_KEYS, "distributor", "lot.*")
    )
    price_window = Window.partitionBy(*MATCH_KEYS).orderBy("lot_price", "quote_id")
    ranked_lots = largest_lots.select(
        "*",
        F.row_number().over(price_window).alias("fill_no"),
        (F.sum(stock.cast("decimal(20)")).over(price_window) - stock).alias(
            "stock_before"
        ),
        F.max(stock).over(Window.partitionBy(*MATCH_KEYS)).alias("largest_lot"),
    )
    return (
        skew_join(
            filter_valid_requests(requests), ranked_lots, MATCH_KEYS, nulls_match=True
        )
        .filter("quantity > largest_lot AND quantity > stock_before")
        .withColumn("needed", F.expr("bigint(quantity - stock_before)"))
        .selectExpr(
            *("request_id", "fill_no", "quote_id", "distributor", "lot_price"),
            "least(stock, needed) AS taken",
            "greatest(needed - stock, 0) AS still_needed",
        )
    )


def _stage_requests_and_ranges(
    valid_requests: DataFrame, offers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    ranges = explode_match_keys(_fulfillable_quantity_ranges(offers)).drop(
        "manufacturer"
    )
    return stage(valid_requests.select(*REQUEST_KEYS).distinct()), stage(ranges)


def _cheapest_orders(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    order = F.struct(
        "quote_id", "distributor", "order_quantity", "unit_price", "total_cost"
    )
    best_order = F.min_by(order, F.struct("total_cost", "quote_id")).alias("best")
    return _candidate_orders(requests, ranges).groupBy(*REQUEST_KEYS).agg(best_order)


def _candidate_orders(
    requests: DataFrame, ranges: DataFrame, *group_cols: str
) -> DataFrame:
    """Return candidate orders for each distinct request, including the cheapest per ``group_cols``.

    Quantities up to an offer's minimum order all cost the same, so only the lowest total cost is
    kept for those ranges. Larger quantities are rounded up to the package multiple, ``step``.
    Offers with the same step round identically, so only the lowest unit price per step is kept.
    """
    cost_ranges = ranges.selectExpr(
        *(*MATCH_KEYS, "distributor", "offer.*", "smallest_order"),
        """stack(2,
            from_quantity, least(to_quantity, smallest_order), NULL,
            smallest_order * offer.unit_price,
            greatest(from_quantity, smallest_order), to_quantity, step, offer.unit_price
        ) AS (from_quantity, to_quantity, step, cost)""",
    ).filter("from_quantity <= to_quantity")
    offer_ranges = cost_ranges.selectExpr(
        *(*MATCH_KEYS, *ENDPOINT_COLUMNS, "step", *group_cols),
        "struct(cost, quote_id, distributor, unit_price, smallest_order) AS offer",
    )
    order_quantity = F.coalesce(
        round_up(F.col("quantity"), F.col("step")), "offer.smallest_order"
    )
    return (
        range_join(
            requests,
            offer_ranges,
            MATCH_KEYS,
            [F.min("offer").alias("offer")],
            ("step", *group_cols),
        )
        .select(*REQUEST_KEYS, "offer.*", order_quantity.alias("order_quantity"))
        .withColumn("total_cost", F.expr("order_quantity * unit_price"))
    )


def _fulfillable_quantity_ranges(offers: DataFrame) -> DataFrame:
    """Return the range of requested quantities that each offer's price tiers cover after rounding."""
    tier_ranges = sellable_quantity_ranges(offers).withColumn(
        "step", F.greatest("package_multiple", F.lit(1))
    )
    step = F.col("step")
    order_bounds = tier_ranges.withColumns(
        {
            "smallest_order": round_up(F.greatest("min_quantity", F.lit(1)), step),
            "first_order": round_up(F.col("from_quantity"), step),
            "last_order": round_down(F.col("to_quantity"), step),
        }
    )
    return order_bounds.filter("first_order <= last_order").selectExpr(
        *(
            "part_no",
            "manufacturer",
            "distributor",
            "step",
            "smallest_order",
            "first_order",
        ),
        "if(first_order = smallest_order, 1, first_order - step + 1) AS from_quantity",
        "last_order AS to_quantity",
        "struct(unit_price, quote_id) AS offer",
    )
