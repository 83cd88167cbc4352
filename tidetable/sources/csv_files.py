"""Read and write CSV files with Spark's built-in CSV data source."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    rtrim,
    when,
)
from pyspark.sql.types import StructType

from tidetable.functions.quoting import as_column, quoted
from tidetable.operators.columns import union_tables
from tidetable.sources.csv_text import (
    MISSING_TOKENS,
    parse_csv_records,
    inferred_type,
    cast_field,
)

# Use standard CSV quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# The fastest compression level already removes most of the redundancy in joined rows.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Placeholder names that Spark and pandas give an unnamed column, typically a saved row index.
_UNNAMED_COLUMN_PATTERN = re.compile(r"_c\d+|Unnamed: \d+")
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")
_FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# Maximum size of a file that a task reads as a single string.
WHOLE_FILE_BYTES = 64 * 2**20


def write_csv(df: DataFrame, folder: str) -> None:
    """Write gzipped CSV to a new directory, with null as an empty field and empty string as ``""``.

    Fields may contain line breaks, so the files are not splittable even without compression.
    """
    df.write.options(**_EXPORT_OPTIONS, **_COMPRESSION_OPTIONS).csv(folder)


def read_exported_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_csv`` losslessly. Without a schema, every column is a string."""
    # A sentinel nullValue that never occurs in the data keeps "" distinct from an empty field.
    reader = spark.read.options(**_EXPORT_OPTIONS, multiLine=True, nullValue="\0null\0")
    return reader.csv(paths, schema)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = True,
    with_file_name: bool = False,
) -> DataFrame:
    """Read and union CSV files of any size, with one scan per distinct header.

    Columns are matched by exact name, and a saved row index is dropped. Missing columns,
    ``missing`` tokens and values that fail to cast become null. Without a ``schema``, all named
    columns are kept and their types are inferred from all records in an extra scan. If no field
    contains a line break, disable ``multi_line`` so that Spark can split large files.
    """

    def is_selected(name: str) -> bool:
        return (
            name in schema.names
            if schema
            else not _UNNAMED_COLUMN_PATTERN.fullmatch(name)
        )

    def read_file_group(files: list[str]) -> DataFrame:
        header = spark.read.options(**_CSV_OPTIONS).csv(files[0]).schema
        # Set lineSep explicitly: auto-detection would also convert CRLF to LF inside quoted fields.
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line, lineSep="\n")
        df = reader.csv(files, header)
        first_col, *other_cols = map(as_column, header.names)
        is_empty_line = (
            first_col.eqNullSafe("\r") & coalesce(*other_cols, lit(None)).isNull()
        )
        return df.where(~is_empty_line).select(
            expr(f"{_FILE_NAME_SQL} AS _file_name"),
            *[
                rtrim(as_column(n), lit("\r")).alias(n)
                for n in filter(is_selected, header.names)
            ],
        )

    raw_df = union_tables(map(read_file_group, _group_files_by_header(spark, paths)))
    if schema is None:
        names = raw_df.columns[1:]
        cleaned_cols = [
            when(~as_column(name).isin(*missing), as_column(name)) for name in names
        ]
        data_types = raw_df.agg(*map(inferred_type, cleaned_cols)).first()
        schema = StructType.fromDDL(
            ", ".join(f"{quoted(n)} {t}" for n, t in zip(names, data_types))
        )
    missing_cols = {
        name: expr("string(NULL)")
        for name in schema.names
        if name not in raw_df.columns
    }
    return raw_df.withColumns(missing_cols).select(
        *[col("_file_name").alias("file_name")] * with_file_name,
        *[
            cast_field(as_column(f.name), f.dataType, missing).alias(f.name)
            for f in schema
        ],
    )


def read_csv_folder(
    spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.csv"
) -> DataFrame:
    """Read the matching files in ``folder`` into ``file_name`` and the columns of ``schema``.

    Files up to ``WHOLE_FILE_BYTES`` share one scan regardless of their headers. Larger files are
    streamed by ``read_csv``. The result is empty if no files match.
    """
    records = parse_csv_records(
        read_file_texts(spark, folder, pattern, WHOLE_FILE_BYTES), schema
    )
    listing = spark.read.load(str(folder), "binaryFile", pathGlobFilter=pattern)
    large_files = listing.where(col("length") > WHOLE_FILE_BYTES).select(
        "_metadata.file_path"
    )
    # Safe to collect: one row per large file is no more than Spark's own file index holds.
    paths = [_escape_glob_path(uri) for (uri,) in large_files.collect()]
    if not paths:
        return records
    return records.union(read_csv(spark, paths, schema, with_file_name=True))


def _escape_glob_path(uri: str) -> str:
    return _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(uri))


def _group_files_by_header(
    spark: SparkSession, paths: str | list[str]
) -> list[list[str]]:
    """Group non-empty files by header line, since Spark would match their columns by position."""
    lines = spark.read.text(paths).where(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    first_lines = (
        lines.selectExpr("_metadata.file_path AS uri", "value")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("uri")
        .agg(min_by("value", "place"))
    )
    files_by_header = defaultdict(list)
    # Safe to collect: one row per file, like Spark's own file index.
    for uri, header in sorted(first_lines.collect()):
        files_by_header[header].append(_escape_glob_path(uri))
    return list(files_by_header.values())


def read_file_texts(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    max_bytes: int | None = None,
) -> DataFrame:
    """Read the files in ``folder`` as ``(file_name, file_text)`` rows for ``parse_csv_records``.

    This suits many small files with different headers. Each file must fit in a task's memory or be
    excluded by ``max_bytes``. The read is not recursive and saved tables live in subdirectories, so
    a job that exports to the same directory never reads its own output.
    """
    files = spark.read.text(str(folder), wholetext=True, pathGlobFilter=pattern)
    if max_bytes is not None:
        files = files.where(col("_metadata.file_size") <= max_bytes)
    return files.selectExpr(f"{_FILE_NAME_SQL} AS file_name", "value AS file_text")
