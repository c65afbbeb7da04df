"""All named queries. Each takes a session and a folder of extracts, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from custlake.analytics import queries as analytics
from custlake.changes import queries as changes
from custlake.engagement import queries as engagement
from custlake.identity import queries as identity
from custlake.models import queries as models
from custlake.plans import queries as plans
from custlake.quality import queries as quality


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    return {
        name: function
        for module in (plans, quality, changes, analytics, engagement, identity, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
