"""A copy of the smallest dataset with edge cases injected. All injected values are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime

from tests.helpers import read_rows, write_rows, write_tables
from tidetable.sources.catalog import NUMBER, SCHEMAS, table_path

NON_NULLABLE_COLUMNS = {
    "sale_id",
    "item_id",
    "store_id",
    "station_id",
    "area_id",
    "parcelid",
    "id",
    "lookup_name",
    "type_code",
    "valuation_id",
    "model_name",
}
# Only these columns get infinities, which would make plain sums over the others undefined.
INFINITY_ALLOWED_COLUMNS = {
    "consumption",
    "solar",
    "lotsizesquarefeet",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "logerror",
}
EDGE_CASE_VALUES = {
    "sale_date": [
        "Mon, 29 Feb 2016 23:59:59 GMT",
        "Sun, 29 Feb 2015 00:00:00 GMT",
        "Fri, 01 Jan 2010 00:00:00 GMT",
        "tue, 01 Jan 2013 00:00:00 GMT",
        "Tue, 01 JAN 2013 00:00:00 GMT",
        "Tue, 01 Jam 2013 00:00:00 GMT",
        "Tue, 1 Jan 2013 00:00:00 GMT",
        "Tue, 01 Jan 2013 24:00:00 GMT",
        "Tue, 01 Jan 2013 00:00:00 GMT\n",
        "Tue, 01 Jan 2013 00:00:00 CET",
    ],
    "date_text": [
        "2015-3-7",
        "2015-02-30",
        "2015-03-07T01:02:03",
        "2015-03-08 02:30:00",
        "\t2015-03-07",
        "MAR 7 2015",
        " Mar 07 2015 ",
        "Mar 007 2015",
        "Feb:30:2016",
        "mar:7:2015",
        "2015",
    ],
    "transactiondate": ["2017", " 2017-01-01", "2018-01-01", "2017-12-31é", ""],
    "store_state": ["All", "", "qe ", "😀"],
    "item_brand": ["", "é", "é", 'a,"b"\r\n'],
    "weather": ["", "😀", "￮", "sun "],
    "read_at": [datetime(2014, 12, 31, 23, 59, 59, 999999), datetime(2016, 2, 29)],
    "obs_date": [datetime(2010, 1, 31), datetime(2018, 12, 31)],
    "propertylandusetypeid": [261.5],
    "yearbuilt": [1990.5, 2030.5],
}


def make_response(response_id, feed, resource, page_no, body, status=200):
    path = f"/api/v1/{resource}?page={page_no}"
    return (
        response_id,
        feed,
        resource,
        page_no,
        path,
        datetime(2018, 2, 1),
        status,
        body,
    )


def make_page_body(resource, records, max_page=1, next_page=None):
    next_url = None if next_page is None else f"/api/v1/{resource}?page={next_page}"
    return json.dumps(
        {"payload": {resource: records, "max_page": max_page, "next_page": next_url}}
    )


def _make_edge_case_responses() -> list[tuple]:
    malformed = [
        {"sale_id": 7, "item": 1.5, "store": "x", "sale_amount": True},
        5,
        None,
        {"item": 1},
    ]
    duplicates = [
        {"sale_id": 8, "item": 1, "store": 1},
        {"sale_id": 8, "item": 1, "sale_date": ""},
    ]
    pages = [
        (901, "sales", 1, make_page_body("sales", malformed, 4, 3)),
        (901, "sales", 3, make_page_body("sales", duplicates, 9, 3)),
        (901, "sales", 3, make_page_body("sales", [{"sale_id": 9}]) + " trailing"),
        (901, "sales", 4, make_page_body("sales", [{"sale_id": 9}]).replace('"', "'")),
        (901, "sales", 0, make_page_body("sales", [{"sale_id": 2**62}])),
        (
            901,
            "items",
            1,
            make_page_body(
                "items", [{"item_id": 1, "item_name": " a\n"}] * 2, 2**31 - 1, 2
            ),
        ),
        (901, "stores", 1, make_page_body("stores", [], None)),
        (902, "sales", 1, make_page_body("sales", {"sale_id": 1})),
        (902, "stores", 1, make_page_body("stores", [{"store_id": 1}], 0), 500),
        (903, "sales", 1, make_page_body("sales", [{"sale_id": 10}], 0)),
        (903, "Returns", 1, make_page_body("Returns", [1, 2], 1)),
    ]
    return [
        make_response(10**12 + index, *fields) for index, fields in enumerate(pages)
    ]


EDGE_CASE_FILES = [
    (
        "sales_a.csv",
        "retail",
        '﻿\r\n\n"sale_id",sale_date\r\n1,"a\r\n\r\n""b"""\r\n,\r\n2',
    ),
    (
        "sales_b.csv",
        "retail",
        'sale_amount,sale_date,item\n1e3,5" wide,1.5\n3d,"NA",+4,x\n \n',
    ),
    ("sales_c.CSV", "retail", "sale_id\n1\n"),
    ("items_long.csv", "retail", 'item_id,item_name\n1,"' + 'a,""\n' * 20_000 + '"\n'),
    ("coffee_a.csv", "coffee", "amount,date\n.5, Mar 07 2015 \nNaN,Mar:7:2015\n"),
    ("energy_a.csv", "energy", "date,Date,wind\nx, 2015-03-07,-0.0\n"),
]


def _inject_edge_cases(table_name: str, rows: list[dict], rng: random.Random) -> None:
    for field in SCHEMAS[table_name]:
        if field.name in NON_NULLABLE_COLUMNS:
            continue
        edge_values = [None, *EDGE_CASE_VALUES.get(field.name, [])]
        if field.dataType == NUMBER:
            edge_values += [math.nan, -0.0, 0.0]
        if field.name in INFINITY_ALLOWED_COLUMNS:
            edge_values += [math.inf, -math.inf]
        for row, value in zip(rng.sample(rows, len(rows)), edge_values * 2):
            row[field.name] = value


def write_edge_case_tables(source_dir: str, output_dir: str) -> None:
    """Write each table as three Parquet files with edge cases injected.

    Some tables are also skewed so that a third of their rows are duplicates of a single row.
    """
    rng = random.Random(7)
    for table_name in SCHEMAS:
        rows = read_rows(source_dir, table_name)
        if table_name == "api_responses":
            rows += _make_edge_case_responses()
        elif table_name == "csv_files":
            rows += EDGE_CASE_FILES
        else:
            if table_name == "store_sales":
                rows = list({row["sale_id"]: row for row in rows}.values())
            hot_key_row = dict(rows[len(rows) // 2])
            _inject_edge_cases(table_name, rows, rng)
            if table_name == "store_sales":
                rows += [{**hot_key_row, "sale_id": -1}] * (len(rows) // 2)
            elif table_name in (
                "temperatures",
                "daily_weather",
                "daily_energy",
                "predictions_2017",
            ):
                rows += [hot_key_row] * (len(rows) // 2)
        rng.shuffle(rows)
        for part in range(3):
            write_rows(
                f"{table_path(output_dir, table_name)}/part-{part}.parquet",
                table_name,
                rows[part::3],
            )


def write_empty_tables(output_dir: str) -> None:
    write_tables(output_dir, **dict.fromkeys(SCHEMAS, []))
