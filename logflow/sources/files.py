"""Text, JSON Lines and delimited-text input and output, and catalog tables.

Writers take a ``mode`` ('errorifexists' by default, or 'overwrite', 'append', 'ignore') so a job
never silently replaces an existing result unless asked to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Default text layout of catalog tables declared without a row format: fields separated by
# U+0001, null written as \N, no quoting.
TABLE_TEXT_SEPARATOR = "\u0001"
TABLE_TEXT_NULL = "\\N"


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row (the value of ``column``), one file per partition."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the text files under ``path`` as a ``value`` column.

    Only a newline ends a line; a carriage return is part of it.
    """
    return spark.read.text(path, lineSep="\n")


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON Lines; null fields are omitted, as JSON writers usually do."""
    df.write.mode(mode).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with an explicit schema (no inference pass over the data)."""
    return spark.read.schema(schema).json(path)


def write_table_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export rows in the default catalog-table text layout (U+0001 separated, \\N for null).

    The layout has no way to write a newline or its separator inside a text, so a row that holds
    one fails the export.
    """
    unwritable = f"a text holds a newline or U+{ord(TABLE_TEXT_SEPARATOR):04X}, which this layout cannot hold"
    fields = []
    for name in df.columns:
        text = F.col(name).cast("string")
        safe = F.when(text.rlike(f"[\n{TABLE_TEXT_SEPARATOR}]"),
                      F.raise_error(F.lit(f"{name}: {unwritable}")).cast("string")).otherwise(text)
        fields.append(F.coalesce(safe, F.lit(TABLE_TEXT_NULL)))
    df.select(F.concat_ws(TABLE_TEXT_SEPARATOR, *fields).alias("value")).write.mode(mode).text(path)


def read_table_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files in the default catalog-table text layout with a declared schema.

    Only a newline ends a row and only ``\\N`` is null, so quotes, carriage returns and empty texts
    are kept byte for byte.
    """
    fields = F.split("value", TABLE_TEXT_SEPARATOR, -1)
    columns = []
    for i, field in enumerate(StructType.fromDDL(schema)):
        text = F.get(fields, i)
        columns.append(F.when(text != TABLE_TEXT_NULL, text).cast(field.dataType).alias(field.name))
    return spark.read.text(path, lineSep="\n").select(*columns)


def save_table(df: DataFrame, table: str, path: str | None = None,
               mode: str = "errorifexists") -> DataFrame:
    """Save ``df`` as catalog table ``table`` (stored at ``path`` when given) and read it back."""
    writer = df.write.mode(mode)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
