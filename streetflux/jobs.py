"""Job registry. A job is a public function of ``(spark, data_dir, **options)`` in one of the job modules."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from streetflux.plans import (
    clustering,
    collection,
    congestion,
    csv_history,
    decisions,
    end_to_end,
    features,
    forecast,
    history,
    ingest,
    network,
    published_files,
    publishing,
    study,
    weather,
)
from streetflux.streaming import collection as live_collection
from streetflux.streaming import history as live_history
from streetflux.streaming import published_files as live_files
from streetflux.streaming import weather as live_weather

MODULES = (
    ingest,
    network,
    collection,
    history,
    csv_history,
    congestion,
    forecast,
    published_files,
    publishing,
    weather,
    features,
    clustering,
    study,
    decisions,
    end_to_end,
    live_collection,
    live_history,
    live_files,
    live_weather,
)


def _is_job(name: str, member: object, module_name: str) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module_name
    ):
        return False
    required = [
        p.name
        for p in inspect.signature(member).parameters.values()
        if p.default is p.empty
    ]
    return required == ["spark", "data_dir"]


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member, module.__name__)
    }


JOBS = discover_jobs(*MODULES)
