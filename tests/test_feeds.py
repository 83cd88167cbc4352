"""Tests for pagination, link traversal, caching and fetching, using fake servers and responses."""

from __future__ import annotations

import random

import pytest

from tests.awkward_data import make_page_body, make_response
from tests.helpers import assert_rows_equal, saved, collect_tuples, write_tables
from tidetable.operators.chains import follow_links
from tidetable.plans import feeds
from tidetable.scratch import literal_table
from tidetable.sources import pages
from tidetable.sources.catalog import SCHEMAS
from tidetable.sources.links import LinkedListings
from tidetable.sources.saved import SavedTable
from tidetable.sources.web import WebClient, http_get


def make_sale(sale_id, amount=1.0) -> dict:
    return {"sale_id": sale_id, "sale_amount": amount}


def parse_sales_responses(spark, responses):
    return feeds.parse_listings(
        literal_table(spark, responses, SCHEMAS["api_responses"]), "sales"
    )


@pytest.mark.parametrize("walk_links", [1000, 3])
def test_sequential_traversal_and_pointer_doubling_follow_random_chains(
    spark, walk_links
):
    rng, links, expected = random.Random(5), [], []
    for group in range(60):
        size = rng.randint(1, 18)
        targets = {
            n: rng.choice([n + 1] * 12 + [None, rng.randrange(size)])
            for n in range(size)
        }
        start = 0 if group else None
        links += [
            (group, node, target, node == start) for node, target in targets.items()
        ]
        visited, node = [], start
        while node in targets and node not in visited:
            visited.append(node)
            node = targets[node]
        expected += [(group, node, hop) for hop, node in enumerate(visited, 1)]
    links_df = literal_table(
        spark, links, "g int, node int, next int, is_start boolean"
    )
    assert_rows_equal(follow_links(links_df, ["g"], walk_links), expected)


def test_invalid_responses_are_labelled_with_failure_reason(spark):
    valid_body = make_page_body("sales", [make_sale(1)])
    cases = [
        (None, None, "no answer"),
        (503, valid_body, "error status"),
        (200, None, "malformed body"),
        (200, valid_body[:-1], "malformed body"),
        (200, valid_body + "}", "malformed body"),
        (200, valid_body.replace("1.0", "NaN"), "malformed body"),
        (200, '{"payload": null}', "no record list"),
        (200, make_page_body("items", []), "no record list"),
        (200, make_page_body("sales", "[]"), "no record list"),
        (200, make_page_body("sales", []), None),
        (200, f" {valid_body}\n", None),
    ]
    responses = [
        make_response(response_id, 1, "sales", 1, body, status)
        for response_id, (status, body, _) in enumerate(cases)
    ]
    problems_df = parse_sales_responses(spark, responses).select(
        "response_id", "problem"
    )
    assert_rows_equal(
        problems_df, [(response_id, case[2]) for response_id, case in enumerate(cases)]
    )


def test_missing_pages_are_reported_as_ranges_across_blocks(spark):
    last_page = 2**31 - 1
    loaded_pages = [1, 2, 5, 65_535, 65_536, 200_000]
    responses = [
        make_response(n, 1, "sales", n, make_page_body("sales", [], last_page))
        for n in loaded_pages
    ]
    responses += [make_response(7, 1, "sales", 140_000, None, 500)]
    responses += [
        make_response(8 + n, 2, "sales", 2 + n * 70_000, make_page_body("sales", []))
        for n in (0, 1)
    ]
    gaps_df = pages.missing_pages(parse_sales_responses(spark, responses)).drop(
        "resource_name"
    )
    expected = [
        (1, 3, 4),
        (1, 6, 65_534),
        (1, 65_537, 199_999),
        (1, 200_001, last_page),
        (2, 1, None),
    ]
    assert_rows_equal(gaps_df, expected)


def test_broken_and_cyclic_page_chains_are_reported(spark):
    links = {"whole": [2, None], "broken": [2, 3], "looping": [2, 1]}
    responses = [
        make_response(
            feed_id * 10 + page_no,
            feed_id,
            "sales",
            page_no,
            make_page_body("sales", [], 2, next_page),
        )
        for feed_id, next_pages in enumerate(links.values())
        for page_no, next_page in enumerate(next_pages, 1)
    ]
    listings = LinkedListings(
        parse_sales_responses(
            spark, [*responses, make_response(99, 3, "sales", 1, "", 500)]
        )
    )
    assert_rows_equal(
        listings.unfinished().drop("resource_name"),
        [
            (1, 2, "/api/v1/sales?page=3", "broken"),
            (2, 2, "/api/v1/sales?page=1", "loop"),
            (3, 0, "/api/v1/sales?page=1", "broken"),
        ],
    )


def test_only_feeds_without_valid_first_page_are_reported_as_failed(spark, tmp_path):
    valid_body = make_page_body("stores", [{"store_id": 1}])
    attempts = [
        (1, valid_body, 200),
        (1, None, None),
        (2, valid_body, 500),
        (2, None, None),
    ]
    responses = [
        make_response(response_id, feed_id, "stores", 1, body, status)
        for response_id, (feed_id, body, status) in enumerate(attempts)
    ]
    data_dir = write_tables(tmp_path, api_responses=responses)
    assert feeds.acquire_stores_first_page(spark, data_dir, tmp_path).count() == 1
    assert collect_tuples(saved(spark, tmp_path, "failed_feeds")) == [
        (2, 2, 2, "no answer")
    ]


def test_cached_sales_pages_load_without_source_responses(spark, tiny_dir, tmp_path):
    fetched_df = feeds.acquire_sales_pages(spark, tiny_dir, tmp_path)
    cached_df = feeds.acquire_sales_pages(
        spark, tmp_path / "nowhere", tmp_path, cached=True
    )
    assert cached_df.dtypes == fetched_df.dtypes
    assert_rows_equal(cached_df, collect_tuples(fetched_df))


def test_cold_load_reuses_cache_only_if_all_listings_are_saved(
    spark, tiny_dir, tmp_path
):
    for name in ("items", "stores"):
        SavedTable(spark, tmp_path / name).overwrite(spark.range(1))
    fetched_rows = collect_tuples(feeds.retail_cold_load(spark, tiny_dir, tmp_path))
    assert fetched_rows
    assert_rows_equal(
        feeds.retail_cold_load(spark, tmp_path / "nowhere", tmp_path), fetched_rows
    )


def test_refresh_is_idempotent_and_ignores_stale_pages(spark, tmp_path):
    def refresh(subdir: str, response_id: int, records: list[dict]):
        data_dir = write_tables(
            tmp_path / subdir,
            store_sales=[make_sale(1), make_sale(1), {**make_sale(2), "item": 5}],
            api_responses=[
                make_response(
                    response_id, 1, "sales", 1, make_page_body("sales", records)
                )
            ],
        )
        refreshed_df = feeds.refresh_sales_table(spark, data_dir, tmp_path)
        return refreshed_df.select("sale_id", "item", "sale_amount", "origin")

    records = [make_sale(2, 7), make_sale(3, 8), make_sale(3, 9), make_sale(None)]
    expected = [
        (1, None, 1.0, "kept"),
        (2, None, 7.0, "replaced"),
        (3, None, 9.0, "inserted"),
    ]
    assert_rows_equal(refresh("first", 20, records), expected)
    assert saved(spark, tmp_path, "records_without_id").count() == 1
    assert_rows_equal(refresh("again", 20, records), expected)
    assert_rows_equal(
        refresh("older", 10, [make_sale(2, 0), make_sale(3, 0)]), expected
    )


def three_page_server(url: str, timeout: float):
    """Serve three pages, with the last linking back to the first. The host 'down' never responds."""
    if "//down" in url:
        return None, None
    page_no = int(url.rpartition("=")[2])
    return 200, make_page_body("sales", [make_sale(page_no)], 3, page_no % 3 + 1)


@pytest.mark.parametrize(
    ("method", "options", "n_pages"),
    [
        ("fetch_numbered", {}, 3),
        ("fetch_numbered", {"max_pages": 1}, 1),
        ("fetch_linked", {}, 3),
    ],
)
def test_every_page_is_fetched_once_and_failures_are_retried(
    spark, method, options, n_pages
):
    rows = [(1, "sales", "https://up.invalid/"), (2, "sales", "https://down.invalid")]
    listings_df = literal_table(
        spark, rows, "feed_id bigint, resource_name string, base_url string"
    )
    client = WebClient(three_page_server, attempts=2, pause=0, connections=2)
    responses_df = getattr(client, method)(listings_df, last_id=100, **options)
    assert (
        responses_df.dtypes == literal_table(spark, [], SCHEMAS["api_responses"]).dtypes
    )
    expected = [(1, page_no, 200) for page_no in range(1, n_pages + 1)] + [
        (2, 1, None)
    ] * 2
    assert_rows_equal(
        responses_df.select("feed_id", "page_no", "http_status"), expected
    )
    assert_rows_equal(
        responses_df.select("response_id"), zip(range(101, 101 + len(expected)))
    )
    sales_df = feeds.extract_sales(feeds.parse_listings(responses_df, "sales"))
    assert_rows_equal(sales_df.select("sale_id"), zip(range(1, n_pages + 1)))


def test_executors_download_files_unchanged(spark, tmp_path):
    source_path = tmp_path / "_a b.csv.gz"
    download_dir = tmp_path / "copies"
    content = bytes(range(256)) * 1000
    source_path.write_bytes(content)
    download_dir.mkdir()

    def download(*urls: str):
        urls_df = literal_table(spark, zip(urls), "url string")
        return collect_tuples(
            WebClient(attempts=1, connections=1).download(
                urls_df, download_dir.as_uri()
            )
        )

    [(_, file_name, downloaded_name)] = download(
        source_path.as_uri(), source_path.as_uri()
    )
    assert (
        file_name == source_path.name
        and (download_dir / downloaded_name).read_bytes() == content
    )
    assert http_get((tmp_path / "b.csv").as_uri(), 1) == (None, None)
    with pytest.raises(Exception, match="Could not download"):
        download((tmp_path / "b.csv").as_uri())
