"""Parse CSV records from a DataFrame of whole-file contents, ``(file_name, file_text)``.

Spark's CSV reader matches columns across files by position. This module resolves columns from each
file's own header while reading, so the cost does not grow with the number of distinct headers.

A file may start with a byte order mark and use LF or CRLF line endings. Quoted fields may contain
commas, line breaks and doubled quotes. Empty lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    elt,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from tidetable.functions.numeric import DECIMAL_PATTERN, INTEGER_PATTERN, parse_double
from tidetable.session import shuffle_partitions

# Tokens parsed as null. 'None' is excluded because it is a valid label in some columns.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Each file's records are split into batches of this size, which can be parsed in parallel.
_RECORDS_PER_BATCH = 2_000

# A quote is special only at the start of a field. Possessive quantifiers prevent backtracking, so
# matching takes linear time and constant stack space regardless of field or file length.
_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\n|\r\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, rf'\A"({_QUOTED_BODY_PATTERN})"?', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def cast_field(
    text: Column, data_type: DataType, missing: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Cast ``text`` to ``data_type``, returning null for ``missing`` tokens and invalid values."""
    value = (
        parse_double(text)
        if isinstance(data_type, DoubleType)
        else text.try_cast(data_type)
    )
    return when(~array_contains(lit(list(missing)).cast("array<string>"), text), value)


def _batch_records(files: DataFrame) -> DataFrame:
    """Split files into record batches, as ``(file_name, header, skipped, records)`` rows.

    ``skipped`` is the batch's record offset within its file. Batches are repartitioned across all
    tasks so that a large file does not cause a straggler.
    """
    text = expr(r"if(startswith(file_text, '\ufeff'), substr(file_text, 2), file_text)")
    lines = regexp_extract_all(text, lit(_RECORD_PATTERN), 0).alias("lines")
    offsets_sql = f"sequence(0, greatest(size(lines) - 2, 0), {_RECORDS_PER_BATCH})"
    batch_sql = f"named_struct('skipped', start, 'records', slice(lines, start + 2, {_RECORDS_PER_BATCH}))"
    batches_sql = f"inline(transform({offsets_sql}, start -> {batch_sql}))"
    return (
        files.select("file_name", lines)
        .selectExpr("file_name", "get(lines, 0) AS header", batches_sql)
        .repartition(shuffle_partitions(files.sparkSession), "file_name", "skipped")
        .withColumn("header", _split_fields(col("header")))
    )


def _explode_batches(batches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``(file_name, *extra_cols, record_no, record, fields)`` row per record."""
    records = batches.select("file_name", *extra_cols, "skipped", posexplode("records"))
    return records.selectExpr(
        "file_name", *extra_cols, "skipped + pos + 1 AS record_no", "col AS record"
    ).withColumn("fields", _split_fields(col("record")))


def parse_csv_records(
    files: DataFrame, schema: StructType, audit: bool = False
) -> DataFrame:
    """Parse each record into ``file_name`` and the columns of ``schema``, matched by header name.

    Unnamed columns, undeclared columns and extra fields are ignored. Missing fields, null tokens
    and values that fail to cast become null.

    ``audit`` adds a ``defect`` struct, which is null for valid records. If the field count differs
    from the header's or a cast fails, it contains the raw record, its number and the error details.
    """
    positions = transform(
        lit(schema.names), lambda name: array_position("header", name) - 1
    )
    batches = _batch_records(files).withColumns(
        {"places": positions.cast("array<int>"), "expected_fields": size("header")}
    )
    fields_by_col = {f"text_{i}": field for i, field in enumerate(schema)}
    records = _explode_batches(batches, "places", "expected_fields").withColumns(
        {
            raw_col: expr(f"get(fields, places[{i}])")
            for i, raw_col in enumerate(fields_by_col)
        }
    )
    values = {
        raw_col: cast_field(col(raw_col), field.dataType)
        for raw_col, field in fields_by_col.items()
    }
    columns = [
        value.alias(fields_by_col[raw_col].name) for raw_col, value in values.items()
    ]
    if audit:
        cast_failures = [
            when(
                ~col(raw_col).isin(*MISSING_TOKENS) & values[raw_col].isNull(),
                field.name,
            )
            for raw_col, field in fields_by_col.items()
            if not isinstance(field.dataType, StringType)
        ]
        invalid_col_names = concat_ws(",", *cast_failures)
        n_fields = size("fields")
        details = struct(
            "record_no",
            "record",
            "expected_fields",
            n_fields.alias("n_fields"),
            invalid_col_names.alias("unreadable_columns"),
        )
        is_malformed = (n_fields != col("expected_fields")) | (invalid_col_names != "")
        columns.append(when(is_malformed, details).alias("defect"))
    return records.select("file_name", *columns)


def _infer_type_code(text: Column) -> Column:
    """Return the code of a field's narrowest type: 0 for bigint, 1 for double, 2 for string.

    A missing field maps to double, because missing numeric values are conventionally NaN.
    """
    return (
        when(text.isNull() | text.isin(*MISSING_TOKENS), 1)
        .when(text.rlike(INTEGER_PATTERN), 0)
        .when(text.rlike(DECIMAL_PATTERN), 1)
        .otherwise(2)
    )


def inferred_type(text: Column) -> Column:
    """Aggregate to the narrowest type that fits all values: 'bigint', 'double' or 'string'."""
    return elt(
        F.max(_infer_type_code(text)) + 1, *map(lit, ("bigint", "double", "string"))
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return the inferred type and non-missing count for each column of each file with records."""
    records = _explode_batches(_batch_records(files), "header")
    cells = records.select(
        "file_name", "fields", posexplode("header").alias("place", "column_name")
    ).withColumn("text", get("fields", "place"))
    text = col("text")
    return cells.groupBy(
        "file_name", expr("place + 1 AS column_no"), "column_name"
    ).agg(
        inferred_type(text).alias("data_type"),
        count("*").alias("n_records"),
        count_if(~text.isin(*MISSING_TOKENS)).alias("n_present"),
    )
