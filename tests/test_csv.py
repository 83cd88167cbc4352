from __future__ import annotations

import math
import re

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.brute_force import (
    DECIMAL_PATTERN,
    NULL_TOKENS,
    csv_table,
    cast_text,
    parse_common_timestamp,
)
from tests.helpers import (
    assert_rows_equal,
    at,
    get_physical_plan,
    read_rows,
    saved,
    collect_tuples,
    write_tables,
)
from tidetable.plans import csv_imports, retail
from tidetable.scratch import literal_table
from tidetable.sources.catalog import ID, SCHEMAS, TEXT, schema_of
from tidetable.sources.csv_files import read_csv, read_exported_csv, read_file_texts
from tidetable.sources.csv_text import parse_csv_records
from tidetable.sources.saved import CsvTable

special_char_text = st.text('ab ,"\n\r\t\\#é😀', max_size=6)


def csv_files(data_dir: str, folder: str | None = None, prefix: str = ""):
    for file in read_rows(data_dir, "csv_files"):
        name = file["file_name"]
        if (
            folder in (None, file["folder"])
            and name.startswith(prefix)
            and name.endswith(".csv")
        ):
            yield name, *csv_table(file["file_text"])


def expected_records(files, schema: StructType) -> list[tuple]:
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    return [
        (
            name,
            *[
                cast_text(dict(zip(header, record)).get(column), dtypes[column])
                for column in dtypes
            ],
        )
        for name, header, records in files
        for record in records
    ]


def test_load_cached_sales_csv(spark, data_dir, tmp_path):
    files = list(csv_files(data_dir, "retail", "sales_"))
    schema = SCHEMAS["store_sales"]
    result = csv_imports.load_cached_sales_csv(spark, data_dir, tmp_path)
    assert_rows_equal(result, expected_records(files, schema))

    def fails_cast(column: str, text: str) -> bool:
        should_cast = column in schema.names and text not in NULL_TOKENS
        return (
            should_cast
            and cast_text(text, schema[column].dataType.simpleString()) is None
        )

    malformed = [
        (name, record_no)
        for name, header, records in files
        for record_no, record in enumerate(records, 1)
        if len(record) != len(header) or any(map(fails_cast, header, record))
    ]
    assert_rows_equal(
        saved(spark, tmp_path, "malformed_records")[["file_name", "record_no"]],
        malformed,
    )


def test_stack_csv_files(spark, data_dir):
    expected = expected_records(
        csv_files(data_dir, "retail"), csv_imports.RETAIL_CSV_SCHEMA
    )
    assert_rows_equal(csv_imports.stack_csv_files(spark, data_dir), expected)


def test_acquire_energy_csv(spark, data_dir):
    expected = expected_records(
        csv_files(data_dir, "energy"), csv_imports.ENERGY_CSV_SCHEMA
    )
    assert_rows_equal(csv_imports.acquire_energy_csv(spark, data_dir), expected)


def test_coffee_calendar(spark, data_dir, tmp_path):
    records = expected_records(
        csv_files(data_dir, "coffee"), csv_imports.COFFEE_CSV_SCHEMA
    )
    expected = [
        (
            (name, ts.date(), amount, ts.year, ts.month, ts.day, f"{ts:%A}")
            if (ts := parse_common_timestamp(text))
            else (name, None, amount, *[None] * 4)
        )
        for name, text, amount in records
    ]
    assert_rows_equal(csv_imports.coffee_calendar(spark, data_dir, tmp_path), expected)
    dates = [row[1] for row in expected if row[1]]
    assert collect_tuples(saved(spark, tmp_path, "date_range")) == [
        (min(dates), max(dates))
    ]
    unparseable = [
        record for record in records if not parse_common_timestamp(record[1])
    ]
    assert_rows_equal(saved(spark, tmp_path, "unreadable_dates"), unparseable)


def test_infer_csv_schemas(spark, data_dir):
    expected = []
    for name, header, records in csv_files(data_dir):
        for index, column in enumerate(header if records else []):
            values = [
                r[index]
                for r in records
                if index < len(r) and r[index] not in NULL_TOKENS
            ]
            dtype = (
                "double"
                if all(re.fullmatch(DECIMAL_PATTERN, value) for value in values)
                else "string"
            )
            if sum(
                bool(re.fullmatch(r"[+-]?\d{1,18}", value)) for value in values
            ) == len(records):
                dtype = "bigint"
            expected.append((name, index + 1, column, dtype, len(records), len(values)))
    assert_rows_equal(csv_imports.infer_csv_schemas(spark, data_dir), expected)


@given(
    st.lists(st.tuples(special_char_text, special_char_text), min_size=30, max_size=60),
    st.booleans(),
)
def test_parses_special_characters_in_quoted_fields(spark, rows, crlf):
    def quote_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    text = ("\r\n" if crlf else "\n").join(
        ",".join(map(quote_field, row)) for row in [("a", "b"), *rows]
    )
    files_df = literal_table(spark, [("f", text)], "file_name string, file_text string")
    records_df = parse_csv_records(files_df, schema_of(b=TEXT, a=TEXT))
    assert collect_tuples(records_df) == [("f", b or None, a or None) for a, b in rows]


def test_schema_inference_scans_source_once(spark, tiny_dir):
    assert (
        get_physical_plan(csv_imports.infer_csv_schemas(spark, tiny_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_large_file_is_parsed_across_multiple_partitions(spark):
    lines = [f'{number},"{"x" * 90}\n"' for number in range(1, 12_001)]
    text = "\n".join(["n,note", *lines, "last"])
    files_df = literal_table(spark, [("f", text)], "file_name string, file_text string")
    records_df = parse_csv_records(files_df, schema_of(n=ID), audit=True)
    rows = collect_tuples(
        records_df.selectExpr("n", "defect.record_no", "spark_partition_id()")
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        [*[(n, None) for n in range(1, 12_001)], (None, 12_001)],
    )
    assert len({row[2] for row in rows}) > 1


@given(
    st.lists(
        st.tuples(*[st.none() | special_char_text] * 2, st.none() | st.floats()),
        min_size=30,
    )
)
def test_export_round_trips_exactly(spark, tmp_path, rows):
    rows = [(*row, at("2020-02-29 01:02:03.000004")) for row in rows]
    rows += [(None,) * 4, ("", " x ", -math.inf, None), ("\r\n", "NA", 5e-324, None)]
    table = CsvTable(spark, tmp_path)
    table.overwrite(
        literal_table(spark, rows, "a string, b string, x double, t timestamp_ntz")
    )
    assert_rows_equal(table.read(), rows, rel=0, margin=0)


def test_export_is_idempotent(spark, awkward_dir, tmp_path):
    retail.combine_sales(spark, awkward_dir, tmp_path)
    combined_df = retail.combine_sales(spark, awkward_dir, tmp_path)
    assert_rows_equal(
        CsvTable(spark, tmp_path / "combined").read(), collect_tuples(combined_df)
    )


def test_combined_sales_export_is_compressed(spark, tmp_path):
    # The item and address are synthetic test data.
    item_name = 'crème, "extra"\nlarge'
    data_dir = write_tables(
        tmp_path,
        store_sales=[
            (n, 1, 2, "Tue, 01 Jan 2013 00:00:00 GMT", n % 50) for n in range(5000)
        ],
        store_items=[
            (1, "00000000000017", "000000000017", "Sample Farms", item_name, 2.5)
        ],
        stores=[(2, "1 Sample Street, Unit 4", "00349", "Sampleton", "ZZ")],
    )
    combined_df = retail.combine_sales(spark, data_dir, tmp_path)
    files = list(tmp_path.glob("combined/*/part-*"))
    exported_pdf = pd.concat(pd.read_csv(file, dtype=str) for file in files)
    assert list(exported_pdf.columns) == combined_df.columns
    assert_rows_equal(
        exported_pdf.values.tolist(),
        [map(str, row) for row in collect_tuples(combined_df)],
    )
    assert (
        sum(file.stat().st_size for file in files)
        < len(exported_pdf.to_csv(index=False)) / 4
    )


def test_reads_uncompressed_export(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text('n,t\n1,"a,\nb"\n2,""\n3,\n')
    df = read_exported_csv(spark, str(tmp_path), schema_of(n=ID, t=TEXT))
    assert collect_tuples(df) == [(1, "a,\nb"), (2, ""), (3, None)]


def test_read_csv_infers_schema_from_all_records(spark, tmp_path):
    text = '﻿,n,x,"a.b"\r\n0,1,1,None\r\n1,NA,2.5,"two\nlines"\r\n'
    (tmp_path / "saved.csv").write_bytes(text.encode())
    inferred_df = read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [("n", "double"), ("x", "double"), ("a.b", "string")]
    assert collect_tuples(inferred_df) == [
        (1.0, 1.0, "None"),
        (None, 2.5, "two\nlines"),
    ]
    explicit_schema_df = read_csv(spark, str(tmp_path), schema_of(x=ID, absent=TEXT))
    assert collect_tuples(explicit_schema_df) == [(1, None), (None, None)]


def test_read_csv_resolves_columns_by_each_file_header(spark, tmp_path):
    file_contents = {
        "a [1].csv": "a,b\n1,2\n",
        "b.csv": "b,z\n3,x\n",
        "c.csv": "a,b\n5,6\n",
        "d.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    union_df = read_csv(spark, f"{tmp_path}/*.csv", multi_line=False)
    assert union_df.dtypes == [("a", "double"), ("b", "bigint"), ("z", "string")]
    assert_rows_equal(union_df, [(1.0, 2, None), (5.0, 6, None), (None, 3, "x")])


def test_unions_mixed_header_files_without_reingesting_export(spark, tmp_path):
    (tmp_path / "first file.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text("b,z\n3,4\n")
    (tmp_path / "notes.txt").write_text("a\n9\n")
    export = CsvTable(spark, tmp_path / "stacked")
    for _ in range(2):
        export.overwrite(
            parse_csv_records(
                read_file_texts(spark, tmp_path), schema_of(a=ID, b=ID, z=ID)
            )
        )
    assert_rows_equal(
        export.read(), [("first file.csv", 1, 2, None), ("second.csv", None, 3, 4)]
    )
