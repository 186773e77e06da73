"""Materialize intermediate results once and reuse them across a job's analyses."""

from collections import ChainMap
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from subtide.schemas import Tables
from subtide.sources.scratch import materialize

Intermediate = Callable[[Tables], DataFrame]


def reusable(build: Intermediate) -> Intermediate:
    """Decorate ``build`` to return the result ``precompute`` stored under its name, if any."""

    @wraps(build)
    def get_or_build(tables: Tables) -> DataFrame:
        return get_precomputed(tables, build) or build(tables)

    return get_or_build


def get_precomputed(tables: Tables, build: Intermediate) -> DataFrame | None:
    """Return the precomputed result of a ``reusable`` function, or None.

    Intended for steps that have a cheaper fallback than building the full result.
    """
    return tables.get(build.__name__)


def precompute(tables: Tables, *intermediates: Intermediate) -> Tables:
    """Return ``tables`` extended with the given ``reusable`` results, materialized in order."""
    for build in intermediates:
        if build.__name__ not in tables:
            tables = ChainMap(
                {build.__name__: materialize(build(tables), build.__name__)}, tables
            )
    return tables
