"""Estimate each distributor's overall markup, controlling for product mix and competitors.

The fixed-effects model ln(price) = market effect + ln(price factor) is fitted by least squares.
Demeaning within each market eliminates the market effects. This leaves one linear equation per
distributor, with coefficients summed over the markets it shares with each competitor.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.keys import PART_KEY
from quoteladder.market.rivals import aggregate_competitor_pairs
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage_and_count
from quoteladder.pricing.quotes import validate_distributor_count

# Maximum coefficients to collect to the driver. Above this, each iteration runs as a Spark job.
MAX_COLLECTED_COEFFICIENTS = 1_000_000

# In exact arithmetic, the solver would need at most one iteration per distributor.
_MAX_ITERATIONS_PER_EQUATION = 100

_MARKET_KEYS = (*PART_KEY, "round", "entry_quantity")
_RESULT_SCHEMA = "distributor string, n_observations bigint, price_factor double"
_MatVec = Callable[[np.ndarray], np.ndarray]


def fit_price_factors(
    offer_rounds: DataFrame, collect_limit: int = MAX_COLLECTED_COEFFICIENTS
) -> DataFrame:
    """Fit each distributor's ``price_factor``, where 1.1 means 10% above the market level.

    Within each connected component of distributors linked by shared markets, the log factors have
    an observation-weighted mean of zero.
    """
    spark = offer_rounds.sparkSession
    prices = (
        offer_rounds.where("entry_price IS NOT NULL")
        .groupBy(*_MARKET_KEYS, "distributor")
        .agg(F.array(F.min("entry_price")).alias("prices"))
    )
    pairs, n_pairs = stage_and_count(
        aggregate_competitor_pairs(prices, _MARKET_KEYS).selectExpr(
            "weight",
            "rival_share",
            """stack(2, distributor_a, distributor_b, weighted_log_gap,
                        distributor_b, distributor_a, -weighted_log_gap
               ) AS (distributor, rival, gap)""",
        )
    )
    validate_distributor_count(pairs)
    sums = (F.sum(name).alias(name) for name in ("weight", "gap", "rival_share"))
    equations = pairs.groupBy("distributor").agg(*sums).toArrow().to_pandas()
    names = pd.Index(equations["distributor"])
    # A distributor's rival_share sums to 1 per market, so the total is its observation count.
    n_observations = equations["rival_share"].round().to_numpy()
    competitor_matvec = (
        _build_local_matvec if n_pairs <= collect_limit else _build_distributed_matvec
    )(pairs, names)
    diagonal = equations["weight"].to_numpy()
    log_factors = _solve_conjugate_gradient(
        lambda x: diagonal * x - competitor_matvec(x),
        equations["gap"].to_numpy(),
        n_observations,
    )
    rows = zip(names, n_observations.astype(int).tolist(), np.exp(log_factors).tolist())
    return spark.createDataFrame(list(rows), _RESULT_SCHEMA)


def _build_local_matvec(rivals: DataFrame, names: pd.Index) -> _MatVec:
    """Build a driver-side matvec that computes each distributor's weighted sum over competitors."""
    pairs = rivals.select("distributor", "rival", "weight").toArrow().to_pandas()
    row_idx = names.get_indexer(pairs["distributor"])
    col_idx = names.get_indexer(pairs["rival"])
    return lambda x: np.bincount(
        row_idx, pairs["weight"].to_numpy() * x[col_idx], len(names)
    )


def _build_distributed_matvec(rivals: DataFrame, names: pd.Index) -> _MatVec:
    """Build the same matvec as ``_build_local_matvec``, computed with a Spark join."""

    def matvec(x: np.ndarray) -> np.ndarray:
        vector_df = rivals.sparkSession.createDataFrame(
            pd.DataFrame({"rival": names, "x": x})
        )
        grouped = skew_join(rivals, vector_df, ["rival"]).groupBy("distributor")
        totals = grouped.agg(F.expr("sum(weight * x) AS total")).toArrow().to_pandas()
        return totals.set_index("distributor")["total"].reindex(names).to_numpy()

    return matvec


def _solve_conjugate_gradient(
    matvec: _MatVec, rhs: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradient with the diagonal preconditioner ``scale``.

    The system determines x only up to a constant per connected component. Starting from zero
    yields the solution whose ``scale``-weighted mean is zero in each component.
    """
    x, residual = np.zeros_like(rhs), rhs
    direction = residual / scale
    error = residual @ direction
    # Below this tolerance, the residual is just floating-point error from the sums.
    tolerance = 1e-24 * max(error, scale.sum())
    for _ in range(_MAX_ITERATIONS_PER_EQUATION * len(rhs) + 1):
        if not np.isfinite(error):
            break
        if error <= tolerance:
            return x
        product = matvec(direction)
        step_size = error / (direction @ product)
        x = x + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / scale)
        direction = residual / scale + error / previous_error * direction
    raise RuntimeError(
        f"the price factors did not converge; the squared residual is {error}"
    )
