"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries are evaluated as of :data:`AUDIT_TIME` unless given another ``as_of``. Those that run a job write its
outputs to a scratch folder in shared storage; call the job in :mod:`grantscope.plans` to choose the folder.
The ``sql`` folder contains equivalent DuckDB queries, used as an independent check.
"""

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from grantscope.plans.estate import Estate
from grantscope.sources.tables import Tables

AUDIT_TIME = datetime(2026, 6, 1, 6, tzinfo=timezone.utc)


def open_estate(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> Estate:
    """Create an :class:`Estate` over the Parquet tables in ``folder``, evaluated at ``as_of``."""
    return Estate(Tables(spark, folder), as_of)
