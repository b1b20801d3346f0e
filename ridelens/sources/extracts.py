"""Lossless reading and writing of CSV extracts.

Files are UTF-8 with a header and LF line endings. An unquoted empty field is null and a quoted one
is an empty string. Quotes are escaped by doubling. Quoted values may span lines, so files are not
splittable and each is read by a single task: deliver large extracts as multiple files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, coalesce, col, concat_ws, from_csv, lit, when
from pyspark.sql.types import StringType, StructField, StructType

RAW_TEXT_COLUMN = "raw_text"

_CSV_FORMAT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FILE_OPTIONS = {**_CSV_FORMAT_OPTIONS, "header": "true"}
# Spark reads empty strings as null unless nullValue is overridden, so use a Unicode noncharacter.
_SENTINEL_CHAR = chr(0xFDD0)


def write_extracts(df: DataFrame, path: str, records_per_file: int = 500_000) -> None:
    """Write ``df`` as CSV extracts to a new directory."""
    df.write.options(
        **_CSV_FILE_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=records_per_file,
    ).csv(path)


def read_extracts(
    spark: SparkSession, path: str, schema: StructType, crlf: bool = False
) -> DataFrame:
    """Read the extracts in ``path``, setting ``raw_text`` on records that do not match ``schema``.

    The read fails if a file's header does not list the schema's columns in order. Set ``crlf`` for
    files with Windows line endings; those inside quoted values are normalized to LF.
    """
    return (
        spark.read.schema(
            StructType([*schema, StructField(RAW_TEXT_COLUMN, StringType())])
        )
        .options(
            **_CSV_FILE_OPTIONS,
            lineSep="\r\n" if crlf else "\n",
            multiLine="true",
            enforceSchema="false",
            nullValue=_SENTINEL_CHAR,
            timestampNTZFormat="yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSSSSS]",
            columnNameOfCorruptRecord=RAW_TEXT_COLUMN,
        )
        .csv(path)
    )


def rejection_reason(schema: StructType) -> Column:
    """Describe why :func:`read_extracts` rejected a record: wrong field count or type errors."""
    string_schema = ", ".join(
        f"{name} string" for name in [*schema.names, RAW_TEXT_COLUMN]
    )
    raw_fields = from_csv(
        btrim(RAW_TEXT_COLUMN, lit("\r\n")),
        string_schema,
        {
            **_CSV_FORMAT_OPTIONS,
            "nullValue": _SENTINEL_CHAR,
            "columnNameOfCorruptRecord": RAW_TEXT_COLUMN,
        },
    )
    type_errors = [
        when(
            raw_fields[column.name].isNotNull() & col(column.name).isNull(),
            f"{column.name} is not a valid {column.dataType.simpleString()}",
        )
        for column in schema
    ]
    field_count_error = when(
        raw_fields[RAW_TEXT_COLUMN].isNotNull(), f"expected {len(schema)} fields"
    )
    return coalesce(field_count_error, concat_ws("; ", *type_errors))
