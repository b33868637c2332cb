"""Readers for raw responses from the provider's identity API, exported as JSON Lines.

Each line is one response page with the exporter's envelope added: ``account_id`` and ``page_no``,
plus ``entity_arn`` and ``failed_stage`` for last-accessed jobs. The results match the input table
schemas and can be passed to :class:`~grantscope.sources.tables.Tables` as overrides.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantscope.sources.schemas import SCHEMAS

# Field order must match the column order of the corresponding input table.
EXPORT_SCHEMAS = {
    "role_pages": """
        account_id string, page_no bigint,
        Roles array<struct<RoleName: string, Arn: string, Path: string, CreateDate: timestamp>>
    """,
    "user_pages": """
        account_id string, page_no bigint,
        Users array<struct<UserName: string, Arn: string, Path: string, CreateDate: timestamp>>
    """,
    "access_reports": """
        account_id string, entity_arn string, page_no bigint, JobId string, failed_stage string,
        JobStatus string, Error struct<Message: string>,
        ServicesLastAccessed array<struct<
            ServiceName: string, ServiceNamespace: string, LastAuthenticated: timestamp,
            TotalAuthenticatedEntities: bigint>>
    """,
}


def scan_roles(spark: SparkSession, path: str) -> DataFrame:
    """Read exported role listings as a ``role_pages`` table."""
    return _scan_export(spark, path, "role_pages")


def scan_users(spark: SparkSession, path: str) -> DataFrame:
    """Read exported user listings as a ``user_pages`` table."""
    return _scan_export(spark, path, "user_pages")


def scan_access_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read exported last-accessed responses as an ``access_reports`` table."""
    return _scan_export(spark, path, "access_reports")


def rename_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Rename and cast columns and nested fields by position to match ``schema``."""
    fields = zip(df.columns, StructType.fromDDL(schema), strict=True)
    return df.select(
        *(F.col(name).cast(field.dataType).alias(field.name) for name, field in fields)
    )


def _scan_export(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return rename_to_schema(
        spark.read.json(path, EXPORT_SCHEMAS[table_name], mode="FAILFAST"),
        SCHEMAS[table_name],
    )
