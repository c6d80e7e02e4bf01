"""Write small staging directories from Python rows. All test data is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cargolake.sources.schemas import STAGING_TABLES, staging_schema


def write_staging(path: Path, **tables: list[dict]) -> str:
    """Write all twelve staging tables; omitted tables are empty. See :func:`build_arrow_table`."""
    path.mkdir(parents=True, exist_ok=True)
    assert tables.keys() <= set(STAGING_TABLES)
    for name in STAGING_TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build a staging table from partial rows containing only the columns a test needs.

    Dates, timestamps and decimals may be strings. A missing key defaults to the row number, other
    required columns get a default for their type, and the rest are null.
    """
    required = {
        field.name for field in staging_schema(table_name) if not field.nullable
    }
    schema = to_arrow_schema(staging_schema(table_name).toNullable())
    defaults = {
        field.name: _get_default_value(field.type)
        for field in schema
        if field.name in required
    }
    records = [
        _cast_value({**defaults, schema.names[0]: row_number, **row}, pa.struct(schema))
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def _get_default_value(dtype: pa.DataType) -> object:
    if pa.types.is_temporal(dtype):
        return "2024-01-01"
    if pa.types.is_boolean(dtype):
        return False
    return "x" if pa.types.is_string(dtype) else 1


def _cast_value(value: object, dtype: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(dtype):
        return {
            name: _cast_value(child, dtype.field(name).type)
            for name, child in value.items()
        }
    if pa.types.is_list(dtype):
        return [_cast_value(element, dtype.value_type) for element in value]
    if pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(str(value))
    return date.fromisoformat(str(value)[:10]) if pa.types.is_date(dtype) else value
