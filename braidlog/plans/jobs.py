"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from braidlog.plans import (
    aggregates,
    archive,
    capacity,
    checkpoints,
    deployments,
    ingest,
    lineage,
    monitoring,
    reads,
    reconciling,
    relays,
    totals,
    upkeep,
    writes,
)

_MODULES = (
    ingest,
    totals,
    deployments,
    archive,
    writes,
    relays,
    reads,
    reconciling,
    checkpoints,
    monitoring,
    lineage,
    aggregates,
    upkeep,
    capacity,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
