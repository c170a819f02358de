"""Source table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from samefirm.functions.text import quoted


class SchemaError(ValueError):
    """Raised when a source table has a missing column or a type mismatch."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ATTRIBUTES = {
    "primary_domain": StringType(),
    "primary_name": StringType(),
    "company_country": StringType(),
    "company_status": StringType(),
    "employee_count": LongType(),
    "actual_revenue": StringType(),
    "logo_url": StringType(),
}
_LOCATION = {
    "location_id": LongType(),
    "country_code": StringType(),
    "digits": IntegerType(),
}

COMPANY = _build_schema(company_id=LongType(), **_ATTRIBUTES, **_LOCATION)
CONTACT = _build_schema(
    contactid=LongType(),
    domain=StringType(),
    primary_country=StringType(),
    personal_country=StringType(),
    lvl=StringType(),
    is_suspended=StringType(),
    is_deleted=StringType(),
)
PERSON_POSITION = _build_schema(
    person_id=LongType(),
    company_id=LongType(),
    title_level=StringType(),
    person_source=StringType(),
)
COMPANY_NAICS = _build_schema(company_id=LongType(), naics=StringType())
COMPANY_RELATION = _build_schema(
    company_id=LongType(),
    relationship_company_domain=StringType(),
    relationship=StringType(),
    relationship_country=StringType(),
)
COMPANY_UPDATE = _build_schema(
    update_id=LongType(),
    company_id=LongType(),
    op=StringType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
    **_ATTRIBUTES,
)
COMPANY_PAIR_REVIEW = _build_schema(
    review_id=LongType(),
    company_id_a=LongType(),
    company_id_b=LongType(),
    same_entity=BooleanType(),
)

SCHEMAS = {
    "company": COMPANY,
    "contact": CONTACT,
    "person_position": PERSON_POSITION,
    "company_naics": COMPANY_NAICS,
    "company_relation": COMPANY_RELATION,
    "company_prior": COMPANY,
    "company_update": COMPANY_UPDATE,
    "company_pair_review": COMPANY_PAIR_REVIEW,
}

COMPANY_COLUMNS = tuple(COMPANY.names)
COMPANY_ATTRIBUTES = tuple(_ATTRIBUTES)
LOCATION_COLUMNS = tuple(_LOCATION)
# Jobs add these columns to company rows, so extra source columns cannot use their names.
_ADDED_COLUMNS = ("rule_name", "naics", "duplicated")


def conform_to_schema(
    df: DataFrame, table_name: str, *, further_columns: bool = False
) -> DataFrame:
    """Validate a source table against its schema and select the schema's columns.

    With `further_columns`, company tables also keep any extra columns, after the schema's own.

    Raises:
        SchemaError: If any columns are missing, mistyped or reserved. The message lists them all.
    """
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    errors = []
    for field in SCHEMAS[table_name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    extra_columns = []
    if further_columns and SCHEMAS[table_name] is COMPANY:
        extra_columns = df.drop(*COMPANY_COLUMNS).columns
    errors += [
        f"{column} is reserved"
        for column in extra_columns
        if column.lower() in _ADDED_COLUMNS
    ]
    if errors:
        raise SchemaError(
            f"Table {table_name} does not fit its schema: {'; '.join(errors)}"
        )
    return df.select(*SCHEMAS[table_name].names, *map(quoted, extra_columns))
