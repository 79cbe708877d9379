"""Catalog of all queries that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from licentia.plans.history import queries as history
from licentia.plans.intake import queries as intake
from licentia.plans.learning import queries as learning
from licentia.plans.ownership import queries as ownership
from licentia.plans.quality import queries as quality
from licentia.plans.refresh import queries as refresh
from licentia.plans.registry import queries as registry
from licentia.plans.registry import steps
from licentia.plans.reports import queries as reports
from licentia.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        registry,
        steps,
        refresh,
        intake,
        quality,
        ownership,
        history,
        reports,
        learning,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
