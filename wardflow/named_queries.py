"""Discover the library's named queries. Each takes a SparkSession and a table directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.audit import queries as audit
from wardflow.plans.evaluation import queries as evaluation
from wardflow.plans.export import queries as export
from wardflow.plans.operations import queries as operations
from wardflow.plans.patients import queries as patients
from wardflow.plans.radiographs import queries as radiographs
from wardflow.plans.training import queries as training
from wardflow.plans.triage import queries as triage
from wardflow.streaming import queries as streaming

_MODULES = (
    export,
    patients,
    radiographs,
    audit,
    triage,
    operations,
    evaluation,
    training,
    streaming,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all `queries` modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
