"""API listings paginated by next-page links rather than page numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, max_by

from tidetable.operators.chains import follow_links
from tidetable.scratch import materialize
from tidetable.sources.pages import (
    LISTING_KEYS,
    explode_records,
    latest_valid_responses,
)

# URL path of a page, formatted with the resource name and page number.
PAGE_PATH_TEMPLATE = "/api/v1/%s?page=%d"


class LinkedListings:
    """The pages reachable from each listing's first page by following next-page links.

    ``parsed_df`` comes from ``parse_responses``. It is read several times, so materialize it first.
    Traversal stops at a null link, a page without a valid response, or a cycle.
    """

    def __init__(self, parsed_df: DataFrame, path_template: str = PAGE_PATH_TEMPLATE):
        self._parsed = parsed_df
        self._start = format_string(path_template, "resource_name", lit(1))
        links = latest_valid_responses(parsed_df, "url_path").select(
            *LISTING_KEYS,
            "response_id",
            col("url_path").alias("node"),
            col("next_page").alias("next"),
            (col("url_path") == self._start).alias("is_start"),
        )
        links = materialize(links)
        self._visited = materialize(
            follow_links(links, LISTING_KEYS).join(links, [*LISTING_KEYS, "node"])
        )

    def records(self, resource: str) -> DataFrame:
        """Return ``(feed_id, hop, record_no, *fields)`` for each record on a visited page."""
        resource_filter = col("resource_name") == resource
        hops = self._visited.filter(resource_filter).selectExpr(
            "response_id", "int(hop) AS hop"
        )
        pages = self._parsed.filter(resource_filter).join(hops, "response_id")
        return explode_records(pages, resource, ["feed_id", "hop"])

    def unfinished(self) -> DataFrame:
        """Return the listings that do not end in a null link, and the link where each stopped.

        ``problem`` is 'loop' if that link points to a visited page, otherwise 'broken'.
        """
        last_pages = self._visited.groupBy(*LISTING_KEYS).agg(
            F.max("hop").alias("pages_visited"),
            max_by("next", "hop").alias("stopped_at"),
        )
        incomplete_listings = (
            self._parsed.select(*LISTING_KEYS)
            .distinct()
            .join(last_pages, LISTING_KEYS, "left")
            .filter("pages_visited IS NULL OR stopped_at IS NOT NULL")
            .withColumn("stopped_at", coalesce("stopped_at", self._start))
        )
        visited_pages = self._visited.selectExpr(
            *LISTING_KEYS, "node AS stopped_at", "hop"
        )
        return incomplete_listings.join(
            visited_pages, [*LISTING_KEYS, "stopped_at"], "left"
        ).selectExpr(
            *LISTING_KEYS,
            "coalesce(pages_visited, 0) AS pages_visited",
            "stopped_at",
            "if(hop IS NULL, 'broken', 'loop') AS problem",
        )
