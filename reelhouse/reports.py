"""Report registry. Each report takes a session and a folder with a `<table>.parquet` per table."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics import queries as analytics
from reelhouse.changes import queries as changes
from reelhouse.learning import queries as learning
from reelhouse.loading import queries as loading
from reelhouse.marts import queries as marts
from reelhouse.networks import queries as networks
from reelhouse.plans import queries as plans
from reelhouse.quality import queries as quality
from reelhouse.streaming import queries as streaming

_MODULES = (
    plans,
    marts,
    quality,
    loading,
    changes,
    streaming,
    analytics,
    networks,
    learning,
)

# Every public function of a `queries` module is a report.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
