"""Profile every source column to help validate a column name mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, unix_date
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    TimestampNTZType,
)

from ridelens.functions.clock import to_epoch_microseconds
from ridelens.operators.combine import union_by_name
from ridelens.sources.schemas import SCHEMAS
from ridelens.sources.tables import TableSource, Tables, open_tables

_COLUMNS = [(table, field) for table, schema in SCHEMAS.items() for field in schema]
_LABEL_COLUMNS = ("table_name", "column_name", "source_table", "source_column")


def profile_sources(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the source name, value count and distinct count of each standard column.

    ``top_count`` is the frequency of the most common value. A key with duplicates, or a flag with
    thousands of values, shows that two columns of the same type were swapped in the mapping. Counts
    are exact and exclude nulls. Each table is scanned once, and counts are partially aggregated
    before the shuffle.
    """
    tables = open_tables(spark, source)
    tables.check()
    column_stats = (
        union_by_name(*[_values(tables, name) for name in SCHEMAS])
        .filter(col("number").isNotNull() | col("text").isNotNull())
        .groupBy("column", "number", "text")
        .count()
        .groupBy("column")
        .agg(
            F.sum("count").alias("value_count"),
            count("*").alias("distinct_count"),
            F.max("count").alias("top_count"),
        )
    )
    name_mappings = [
        (
            table,
            field.name,
            tables.mapping.table(table),
            tables.mapping.column(table, field.name),
        )
        for table, field in _COLUMNS
    ]
    labels = [
        lit(list(v))[col("column")].alias(k)
        for k, v in zip(_LABEL_COLUMNS, zip(*name_mappings))
    ]
    profile = (
        spark.range(len(_COLUMNS)).toDF("column").join(column_stats, "column", "left")
    )
    return profile.select(*labels, "value_count", "distinct_count", "top_count").fillna(
        0
    )


def _values(tables: Tables, table_name: str) -> DataFrame:
    """Unpivot a table to one row per cell: a ``column`` index and a ``number`` or ``text`` value."""
    cells = [
        _build_cell_struct(i, field)
        for i, (table, field) in enumerate(_COLUMNS)
        if table == table_name
    ]
    return tables[table_name].select(inline(array(*cells)))


def _build_cell_struct(column_index: int, field: StructField) -> Column:
    value = col(field.name)
    number, text = lit(None), lit(None)
    if field.dataType == StringType():
        text = value
    elif field.dataType == DoubleType():
        # Adding zero normalizes -0.0 to 0.0.
        text = value + 0.0
    elif field.dataType == TimestampNTZType():
        number = to_epoch_microseconds(value)
    else:
        number = unix_date(value) if field.dataType == DateType() else value
    value_columns = number.cast("long").alias("number"), text.cast("string").alias(
        "text"
    )
    return struct(lit(column_index).alias("column"), *value_columns)
