"""Registry of the built-in queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quoteladder.catalog import queries as catalog
from quoteladder.demand import queries as demand
from quoteladder.market import queries as market
from quoteladder.models import queries as models
from quoteladder.plans import queries as plans
from quoteladder.pricing import queries as pricing
from quoteladder.quality import queries as quality
from quoteladder.sketches import queries as sketches
from quoteladder.sources import queries as sources
from quoteladder.sourcing import queries as sourcing
from quoteladder.streaming import queries as streaming
from quoteladder.trends import queries as trends

_QUERY_MODULES = (
    *(plans, pricing, sources, quality, market, trends),
    *(demand, sourcing, catalog, sketches, models, streaming),
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session, a data directory and optional settings."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
