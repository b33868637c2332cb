"""Builders for small test input tables. All accounts, names, keys and addresses are synthetic."""

import json
import uuid
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantscope.plans.estate import Estate
from grantscope.queries import AUDIT_TIME
from grantscope.sources.schemas import SCHEMAS
from grantscope.sources.tables import Tables

HOME = "000000000001"
SIBLING = "000000000002"
OUTSIDER = "999999999999"

_ids = count(1)


def ago(**duration: float) -> datetime:
    return AUDIT_TIME - timedelta(**duration)


def arn(resource: str, account_id: str = HOME) -> str:
    return f"arn:demo:iam::{account_id}:{resource}"


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def deliver(data_dir: Path, table_name: str, rows: list[dict]) -> Path:
    """Append the rows to a table in ``data_dir`` as a new Parquet file and return its path."""
    path = data_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path


def make_estate(
    spark: SparkSession, as_of: datetime = AUDIT_TIME, **tables: list[dict]
) -> Estate:
    dataframes = {
        name: make_dataframe(spark, name, rows) for name, rows in tables.items()
    }
    return Estate(Tables(spark, "unused", **dataframes), as_of)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=str)


def account(account_id: str = HOME, **settings) -> dict:
    return {
        "account_id": account_id,
        "account_name": f"team-{account_id[-1]}",
        **settings,
    }


def make_listing_page(
    kind: str,
    *names: str,
    account_id: str = HOME,
    page_no: int = 0,
    path: str | None = "/",
) -> dict:
    entries = [
        {
            f"{kind}_name": name,
            "arn": arn(f"{kind}/{name}", account_id),
            f"{kind}_path": path,
        }
        for name in names
    ]
    return {"account_id": account_id, "page_no": page_no, f"{kind}_list": entries}


def make_access_response(
    principal: str,
    services: dict[str, datetime | None],
    account_id: str = HOME,
    **overrides,
) -> dict:
    service_entries = [
        {
            "service_name": namespace.upper(),
            "service_namespace": namespace,
            "last_authenticated": timestamp,
        }
        for namespace, timestamp in services.items()
    ]
    page = {
        "account_id": account_id,
        "entity_arn": arn(principal, account_id),
        "page_no": 0,
    }
    return {
        **page,
        "job_status": "COMPLETED",
        "services_last_accessed": service_entries,
        **overrides,
    }


def event(
    timestamp: datetime, caller: str = "role/app", service: str = "s3", **fields
) -> dict:
    return {
        "event_id": next(_ids),
        "event_time": timestamp,
        "delivered_at": timestamp,
        "account_id": HOME,
        "event_region": "north-1",
        "entity_arn": arn(caller),
        "service_namespace": service,
        "action_name": "GetObject",
        **fields,
    }


def policy(owner_arn: str, *statements: dict, kind: str = "identity", **fields) -> dict:
    text = json.dumps(
        {
            "Version": "2012-10-17",
            "Statement": [{"Effect": "Allow", **stmt} for stmt in statements],
        }
    )
    owner = {"account_id": HOME, "owner_arn": owner_arn}
    return {
        "policy_id": next(_ids),
        **owner,
        "policy_kind": kind,
        "policy_text": text,
        **fields,
    }


def config_item(
    resource_type: str, resource_id: str, settings: dict | None, **fields
) -> dict:
    return {
        "account_id": HOME,
        "resource_type": resource_type,
        "resource_id": resource_id,
        "item_seq": next(_ids),
        "captured_at": ago(days=1),
        "deleted": settings is None,
        "config_text": None if settings is None else json.dumps(settings),
        **fields,
    }


def report_object(key: str, document: dict | str | None, **fields) -> dict:
    text = json.dumps(document) if isinstance(document, dict) else document
    version = {"version_id": next(_ids), "created_at": ago(days=1), "size_bytes": 1}
    return {
        **version,
        "bucket_name": "reports",
        "object_key": key,
        "object_text": text,
        **fields,
    }


def catalog(**actions_by_service: list[str]) -> list[dict]:
    return [
        {
            "service_namespace": namespace,
            "service_name": namespace.upper(),
            "actions": [
                {"action_name": name, "access_level": "Write"} for name in action_names
            ],
        }
        for namespace, action_names in actions_by_service.items()
    ]
