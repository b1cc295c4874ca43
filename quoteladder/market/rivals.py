"""Pairwise distributor aggregates, computed with matrix products within each task.

A self-join would produce one row per distributor pair per market. Instead, each block of markets
is pivoted to a price matrix with one column per distributor, and only partial sums are shuffled.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKETS_PER_BLOCK = 2048
_PAIR_KEY = ("distributor_a", "distributor_b")
_TOTAL_COLUMN_TYPES = {
    "n_markets": "bigint",
    "n_contests": "bigint",
    "a_cheaper": "bigint",
    "b_cheaper": "bigint",
    "log_gap": "double",
    "weight": "double",
    "weighted_log_gap": "double",
    "rival_share": "double",
}


def aggregate_competitor_pairs(
    prices: DataFrame, market_keys: Sequence[str]
) -> DataFrame:
    """Aggregate price comparisons per competing pair, with ``distributor_a < distributor_b``.

    ``prices`` has one row per market and ``distributor``, with a fixed-length ``prices`` array
    in which missing prices are null. A comparison is a market and array position at which both
    distributors have a price. With k distributors in the market, the aggregates are:

    * ``n_contests``, ``a_cheaper`` and ``b_cheaper``: comparison counts, in total and by outcome
    * ``n_markets``: the number of markets with at least one comparison
    * ``log_gap``: the sum of ln(a's price / b's price)
    * ``weight`` and ``weighted_log_gap``: the comparison count and ``log_gap``, weighted by 1 / k
    * ``rival_share``: the comparison count, weighted by 1 / (k - 1)
    """
    markets = prices.groupBy(*market_keys).agg(
        F.collect_list(F.struct("distributor", "prices")).alias("sellers")
    )
    columns = dict.fromkeys(_PAIR_KEY, "string") | dict.fromkeys(
        _TOTAL_COLUMN_TYPES, "double"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    partial_sums = (
        markets.filter("size(sellers) > 1")
        .select("sellers")
        .mapInArrow(_aggregate_batches, schema)
    )
    return partial_sums.groupBy(*_PAIR_KEY).agg(
        *(
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in _TOTAL_COLUMN_TYPES.items()
        )
    )


def _aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MARKETS_PER_BLOCK):
            names, prices = _price_matrix(
                batch["sellers"].slice(start, _MARKETS_PER_BLOCK)
            )
            totals = _pairwise_totals(prices)
            a, b = np.nonzero(np.triu(totals["n_contests"], 1))
            columns = [
                names.take(a),
                names.take(b),
                *(totals[name][a, b] for name in _TOTAL_COLUMN_TYPES),
            ]
            yield pa.record_batch(columns, names=[*_PAIR_KEY, *_TOTAL_COLUMN_TYPES])


def _price_matrix(markets: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return sorted distributor names and prices indexed by (market, position, distributor)."""
    sellers = markets.flatten()
    encoded = sellers.field("distributor").dictionary_encode()
    col_indices = np.argsort(
        np.argsort(encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    values = sellers.field("prices").flatten().to_numpy(zero_copy_only=False)
    values = values.reshape(len(sellers), -1)
    row_indices = np.repeat(np.arange(len(markets)), markets.value_lengths().to_numpy())

    prices = np.full((len(markets), values.shape[1], len(col_indices)), np.nan)
    prices[row_indices, :, col_indices[encoded.indices.to_numpy()]] = values
    return encoded.dictionary.sort(), prices


def _pairwise_totals(prices: np.ndarray) -> dict[str, np.ndarray]:
    """Build a square matrix per aggregate, filling each distributor's row from its own markets."""
    n_distributors = prices.shape[2]
    totals = {
        name: np.zeros((n_distributors, n_distributors)) for name in _TOTAL_COLUMN_TYPES
    }
    log_prices = np.log(prices)
    has_price = ~np.isnan(prices).all(axis=1)
    weights = 1 / has_price.sum(axis=1)
    shares = 1 / (has_price.sum(axis=1) - 1)
    for a in range(n_distributors):
        market_mask = has_price[:, a]
        market_prices = prices[market_mask]
        a_prices = prices[market_mask, :, a, None]
        log_ratios = log_prices[market_mask, :, a, None] - log_prices[market_mask]
        n_comparisons = (~np.isnan(log_ratios)).sum(axis=1)
        log_ratio_sums = np.nansum(log_ratios, axis=1)
        totals["n_markets"][a] = (n_comparisons > 0).sum(axis=0)
        totals["n_contests"][a] = n_comparisons.sum(axis=0)
        totals["a_cheaper"][a] = (a_prices < market_prices).sum(axis=(0, 1))
        totals["log_gap"][a] = log_ratio_sums.sum(axis=0)
        totals["weight"][a] = weights[market_mask] @ n_comparisons
        totals["weighted_log_gap"][a] = weights[market_mask] @ log_ratio_sums
        totals["rival_share"][a] = shares[market_mask] @ n_comparisons
    return totals | {"b_cheaper": totals["a_cheaper"].T}
