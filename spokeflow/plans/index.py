"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokeflow.plans import (
    classification,
    events,
    feature_store,
    features,
    files,
    forecasts,
    ingest,
    live_features,
    regression,
)

MODULES = (
    ingest,
    events,
    features,
    feature_store,
    live_features,
    files,
    regression,
    classification,
    forecasts,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
