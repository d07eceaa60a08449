"""Schemas of the tables the library reads, and helpers to validate and conform input DataFrames."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfward.errors import InputError
from shelfward.functions.parsing import QUANTITY_TYPE

TEXT = StringType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ALLOCATIONS = struct_of(
    order_id=TEXT,
    order_status=TEXT,
    material_component_batch=TEXT,
    trial_alias=TEXT,
    material_description=TEXT,
    allocated_qty=BIGINT,
)
INVENTORY = struct_of(
    lot_number=TEXT,
    expiration_date=TEXT,
    warehouse_name=TEXT,
    actual_qty=TEXT,
    trial_alias=TEXT,
    description=TEXT,
    material_number=TEXT,
    country=TEXT,
    wh_lpn_number=TEXT,
    package_status=TEXT,
    dnsa=BIGINT,
)
# Extra inventory column for expiry dates with a time component, in microseconds since midnight UTC.
EXPIRY_TIME = "expiry_time_of_day"
VISITS = struct_of(
    trial_alias=TEXT,
    patient=TEXT,
    visit_date=TEXT,
    site_id=TEXT,
    country=TEXT,
    reported_at=TIMESTAMP,
)
FINDINGS = struct_of(
    id=BIGINT,
    run_timestamp=TIMESTAMP,
    alert_type=TEXT,
    severity=TEXT,
    trial_alias=TEXT,
    location=TEXT,
    batch_lot=TEXT,
    material_description=TEXT,
    expiry_date=DATE,
    days_until_expiry=INT,
    current_quantity=DOUBLE,
    projected_shortage_date=DATE,
    weekly_consumption_rate=DOUBLE,
    weeks_until_stockout=DOUBLE,
    details=TEXT,
    recommended_action=TEXT,
    email_sent=BOOLEAN,
    acknowledged=BOOLEAN,
    acknowledged_by=TEXT,
    acknowledged_at=TIMESTAMP,
    created_at=TIMESTAMP,
)
# Maximum length, in characters, of these findings columns.
FINDINGS_WIDTHS = {
    "alert_type": 50,
    "severity": 20,
    "trial_alias": 100,
    "location": 200,
    "batch_lot": 100,
    "material_description": 500,
    "acknowledged_by": 100,
}
FINDING_UPDATES = struct_of(
    update_id=BIGINT,
    finding_id=BIGINT,
    update_type=TEXT,
    actor=TEXT,
    event_at=TIMESTAMP,
)

DETECTOR_TABLES = {"allocations": ALLOCATIONS, "inventory": INVENTORY, "visits": VISITS}


def conform_to_schema(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """Rename and cast ``columns`` to match the schema of ``table`` in ``DETECTOR_TABLES``.

    Names are matched after normalizing case and separators, so ``Trial Alias`` matches ``trial_alias``.
    Dates and quantities may be typed or strings. Raises ``InputError`` if a column is missing.
    """
    fields = df.schema.fields
    input_fields = {_to_snake_case(field.name): field for field in fields} | {
        field.name: field for field in fields
    }
    missing = [name for name in columns if name not in input_fields]
    if missing:
        raise InputError(
            f"table {table} lacks the columns {missing}; it has {df.columns}"
        )
    for name in columns:
        declared_field = DETECTOR_TABLES[table][name]
        if input_fields[name].name != name:
            df = df.withColumnRenamed(input_fields[name].name, name)
        if input_fields[name].dataType != declared_field.dataType:
            df = df.withColumn(
                name,
                _cast_to_declared_type(declared_field, input_fields[name].dataType),
            )
    return df


def select_required_columns(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """Apply ``conform_to_schema`` and select only ``columns``."""
    return conform_to_schema(df, table, *columns).selectExpr(*columns)


def exceeds_widths(columns: Collection[str]) -> Column:
    """Build a predicate that is true when any of ``columns`` exceeds its length limit in ``FINDINGS_WIDTHS``."""
    conditions = (
        f"length({name}) > {width}"
        for name, width in FINDINGS_WIDTHS.items()
        if name in columns
    )
    return F.expr(f"({' OR '.join(['false', *conditions])}) IS TRUE")


def _to_snake_case(header: str) -> str:
    return re.sub("[^a-z0-9]+", "_", header.lower()).strip("_")


def _cast_to_declared_type(declared_field: StructField, input_type: DataType) -> Column:
    value = F.col(declared_field.name)
    if (
        isinstance(input_type, TimestampType | TimestampNTZType)
        and declared_field.dataType == TEXT
    ):
        value = value.cast(DATE)
    elif isinstance(input_type, FractionalType) and declared_field.name == "actual_qty":
        # Casting a large double to string gives scientific notation, which does not parse as a quantity.
        value = F.coalesce(value.try_cast(QUANTITY_TYPE).cast(TEXT), value.cast(TEXT))
    return value.cast(declared_field.dataType)
