"""Factories for source table rows. All companies, domains and people in the tests are fictional."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from samefirm.sources.schemas import SCHEMAS

Rows = list[dict]

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)


def write_tables(folder: Path, rows_by_table: Mapping[str, Rows]) -> str:
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_company(
    company_id, country="US", status="whitelist", domain="a.test", name="A", **columns
):
    return {
        "company_id": company_id,
        "primary_domain": domain,
        "primary_name": name,
        "company_country": country,
        "company_status": status,
        **columns,
    }


def contact(contactid, country, domain="a.test", lvl="staff", **columns):
    return {
        "contactid": contactid,
        "domain": domain,
        "primary_country": country,
        "lvl": lvl,
        "is_suspended": "0",
        "is_deleted": "0",
        **columns,
    }


def make_person(person_id, company_id, level="staff", source="siq"):
    return {
        "person_id": person_id,
        "company_id": company_id,
        "title_level": level,
        "person_source": source,
    }


def codes(company_id, *naics) -> Rows:
    return [{"company_id": company_id, "naics": code} for code in naics]


def make_relation(company_id, related_domain, relationship="parent", country="US"):
    return {
        "company_id": company_id,
        "relationship_company_domain": related_domain,
        "relationship": relationship,
        "relationship_country": country,
    }


def edit(update_id, hour_offset, row, op="upsert", hours_late=0):
    changed_at = BASE_TIMESTAMP + timedelta(hours=hour_offset)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=hours_late),
    }
    return {"update_id": update_id, "op": op, **timestamps, **row}
