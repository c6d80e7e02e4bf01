"""Readers for text feeds: CSV files with headers and JSON Lines with string-encoded values."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from cargolake.operators.reshape import union_all
from cargolake.sources.files import read_first_line


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read UTF-8 CSV files with ``schema``. Empty fields become null; other text is preserved.

    The header must list the schema's columns in order, and a malformed record fails the job.
    Quoted fields may span lines, so each file is one task: split large feeds into many files.
    """
    files_by_ending: dict[bytes, list[str]] = {}
    for file in map(unquote, spark.read.text(str(path)).inputFiles()):
        files_by_ending.setdefault(read_first_line(spark, file)[-2:], []).append(file)
    groups = (files_by_ending or {b"": []}).items()
    raw_df = union_all(
        _read_csv_as_strings(spark, files, schema, ending) for ending, files in groups
    )
    normalized_df = raw_df.select(
        *(nullif(col(name), lit("")).alias(name) for name in schema.names)
    )
    return restore_types(normalized_df, schema)


def _read_csv_as_strings(
    spark: SparkSession, files: list[str], schema: StructType, header_ending: bytes
) -> DataFrame:
    """Read CSV files as string columns, preserving line endings inside quoted fields.

    Auto-detecting the line separator would also normalize it inside quotes, so records are split
    on LF and any preceding CR is stripped from the last field. The parser already strips the CR
    after a closing quote.
    """
    *leading_columns, last_column = schema.names
    cr_suffix = "\r" if header_ending.endswith(b"\r") else ""
    names = [
        *leading_columns,
        last_column if header_ending.startswith(b'"') else last_column + cr_suffix,
    ]
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in names])
    )
    raw_df = reader.options(
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep="\n",
        escape='"',
        mode="FAILFAST",
    ).csv(files)
    return raw_df.toDF(*schema.names).withColumn(
        last_column, regexp_replace(last_column, cr_suffix + r"\z", "")
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with ``schema``, avoiding any intermediate conversion to float."""
    raw_df = (
        spark.read.schema(_to_string_schema(schema))
        .option("mode", "FAILFAST")
        .json(str(path))
    )
    return restore_types(raw_df, schema)


def restore_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their declared types, failing on any value that does not fit.

    A plain cast would round ``1.005`` to two decimal places, or return null for invalid input if
    ANSI mode is off. Here a value either keeps its full precision or fails the job with an error
    that includes the column name and raw value.
    """
    return df.select(*(_cast_strictly(field).alias(field.name) for field in schema))


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _cast_strictly(field: StructField) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    cast_value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        scale_pattern = rf"\A[+-]?[0-9]*(\.[0-9]{{0,{field.dataType.scale}}}0*)?\z"
        cast_value = when(raw_value.rlike(scale_pattern), cast_value)
    message = concat(
        lit(f"{field.name} is not a {field.dataType.simpleString()}: "), raw_value
    )
    return when(raw_value.isNotNull(), coalesce(cast_value, raise_error(message)))
