"""Tests for jobs that read CSV files from storage. All input files are synthetic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.helpers import assert_rows_equal, at, saved, collect_tuples
from tidetable.plans import csv_folders
from tidetable.sources import csv_files
from tidetable.sources.catalog import ID, TEXT, schema_of
from tidetable.sources.saved import CsvTable


def write_files(folder: Path, file_contents: dict[str, str]) -> list[str]:
    for name, text in file_contents.items():
        (folder / name).write_bytes(text.encode())
    return [(folder / name).as_uri() for name in file_contents]


@pytest.mark.parametrize("whole_file_bytes", [0, 30, 2**20])
def test_small_and_large_files_parse_identically(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    file_contents = {
        "a+b [1].csv": '﻿n,,t\r\n1,0," x,""y""\r\nz"\r\n\r\nNA,1\r\nseven,2,"a\nb",surplus\r\n',
        "c.csv": "t,N\nnull,5\n\n007,6",
        "empty.csv": "",
        "header.csv": "n,t\n",
        "other.txt": "n\n9\n",
    }
    write_files(tmp_path, file_contents)
    records_df = csv_files.read_csv_folder(spark, tmp_path, schema_of(n=ID, t=TEXT))
    first_file_rows = [
        ("a+b [1].csv", *row)
        for row in [(1, ' x,"y"\r\nz'), (None, None), (None, "a\nb")]
    ]
    assert_rows_equal(
        records_df, [*first_file_rows, ("c.csv", None, None), ("c.csv", None, "007")]
    )


def test_load_retail_files_prepares_sales_without_reingesting_output(spark, tmp_path):
    file_contents = {
        "sales_1.csv": ",sale_id,item,sale_amount,sale_date\n"
        '0,1,7,2,"Mon, 02 Jan 2012 00:00:00 GMT"\n',
        "sales_2.csv": 'sale_date,item,sale_id\nsoon,8,\n"Mon, 01 Jan 2012 09:00:00 GMT",7,2\n',
        "items_1.csv": "item_id,item_price,item_upc12\n7,1.5,007\n,9,009\n",
        "items_2.csv": "item_price,item_id\n2.5,7\n",
        "Sales_3.csv": "sale_id\n3\n",
    }
    write_files(tmp_path, file_contents)
    for _ in range(2):
        sales_df = csv_folders.load_retail_files(spark, str(tmp_path), tmp_path)
    columns = [
        "sale_date",
        "sale_id",
        "item_id",
        "item_upc12",
        "store_id",
        "sales_total",
    ]
    assert collect_tuples(sales_df[columns]) == [
        (at("2012-01-01 09:00"), 2, 7, "007", None, None),
        (at("2012-01-02"), 1, 7, "007", None, 5.0),
        (None,) * 6,
    ]
    assert collect_tuples(saved(spark, tmp_path, "unreadable_dates")) == [
        (None, "soon")
    ]
    assert CsvTable(spark, tmp_path / "combined").read().count() == 3


def test_download_saves_byte_identical_copy(spark, tmp_path):
    [url] = write_files(
        tmp_path, {"power.csv": "Date,wind,extra\r\n2015-03-07,1.5,x\r\n"}
    )
    df = csv_folders.download_energy(spark, url, tmp_path)
    assert collect_tuples(df) == [("power.csv", "2015-03-07", None, 1.5, None)]
    manifest_row = saved(spark, tmp_path, "downloads").first()
    copy_path = Path(urlsplit(manifest_row.folder).path, manifest_row.copy_name)
    assert copy_path.read_bytes() == (tmp_path / "power.csv").read_bytes()


def test_energy_series_parses_custom_date_formats_strictly(spark, tmp_path):
    dates = [
        "2015-03-07",
        " 2015/03/07 ",
        "Mar:7:2015",
        "Mar:07:2015",
        "2015/3/7",
        "2015/02/30",
    ]
    urls = write_files(
        tmp_path, {"a.csv": "\n".join(["Date", *dates]), "b.csv": ",solar\n0,2\n"}
    )
    date_formats = ["%Y-%d-%m", "%Y/%m/%d", "%b:%-d:%Y"]
    series_df = csv_folders.download_energy_series(spark, urls, tmp_path, date_formats)
    parsed_row = ("a.csv", at("2015-03-07"), 0, 0, 0, 3, 2015)
    unparsed_row = ("a.csv", None, 0, 0, 0, 0, 0)
    assert_rows_equal(
        series_df,
        [*[parsed_row] * 4, *[unparsed_row] * 2, ("b.csv", None, 0, 0, 2, 0, 0)],
    )
    assert saved(spark, tmp_path, "unreadable_dates").count() == 3
