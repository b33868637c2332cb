"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from grantscope.queries import (
    archive,
    audit,
    configuration,
    exposure,
    logs,
    models,
    permissions,
    steps,
    streams,
    trust,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        audit,
        permissions,
        exposure,
        trust,
        configuration,
        logs,
        archive,
        streams,
        models,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
