"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from saldo.queries import (
    account_feed,
    analysis,
    database,
    estimates,
    loading,
    marts,
    models,
    network,
    postings,
    registers,
    reports,
    restatement,
    runs,
    streams,
)

QUERY_MODULES = (
    loading,
    account_feed,
    marts,
    reports,
    database,
    restatement,
    registers,
    postings,
    analysis,
    runs,
    streams,
    network,
    estimates,
    models,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
