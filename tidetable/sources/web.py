"""Fetch API pages and text files on the executors.

Every response is materialized to shared storage before it is read, so downstream task retries
never repeat a request. Pages use the schema of the ``api_responses`` table. This module runs
on the executors, so the package must be installed there or shipped with ``--py-files``.
"""

from __future__ import annotations

import hashlib
import json
import shutil
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import unquote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidetable.operators.ranks import with_row_number
from tidetable.scratch import materialize
from tidetable.session import add_package_to_worker_path
from tidetable.sources.catalog import SCHEMAS, TEXT, schema_of
from tidetable.sources.links import PAGE_PATH_TEMPLATE
from tidetable.sources.pages import LISTING_KEYS, page_counts, parse_responses

_RESPONSE_SCHEMA = StructType(
    [field for field in SCHEMAS["api_responses"] if field.name != "response_id"]
)
_FILE_COPY_SCHEMA = schema_of(url=TEXT, file_name=TEXT, copy_name=TEXT)


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body, both None if no complete response arrives."""
    try:
        with urlopen(url, timeout=timeout) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status or 200, response.read().decode(charset, "replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class WebClient:
    """An HTTP client with retries, limited to ``connections`` concurrent requests cluster-wide."""

    get: Callable[[str, float], tuple[int | None, str | None]] = http_get
    timeout: float = 5.0
    attempts: int = 3
    pause: float = 1.0
    connections: int = 16
    page_path: str = PAGE_PATH_TEMPLATE

    def download(self, urls: DataFrame, target_uri: str) -> DataFrame:
        """Stream the file at each distinct ``url``, of any size, to the directory ``target_uri``.

        Returns ``(url, file_name, copy_name)``, or fails if a file cannot be fully downloaded. Each
        file is written to a temporary path and renamed to its final '.copy' name once complete.
        """

        def download_file(request: dict) -> Iterator[dict]:
            url = request["url"]
            filesystem, root = FileSystem.from_uri(target_uri)
            copy_name = f"{hashlib.sha256(url.encode()).hexdigest()}.copy"
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            self._copy(url, filesystem, temp_path)
            filesystem.move(temp_path, f"{root}/{copy_name}")
            file_name = unquote(urlsplit(url).path.rpartition("/")[2])
            yield {"url": url, "file_name": file_name, "copy_name": copy_name}

        return self._run(
            urls.select("url").distinct(), download_file, _FILE_COPY_SCHEMA
        )

    def fetch_numbered(
        self, listings: DataFrame, max_pages: int | None = None, last_id: int = 0
    ) -> DataFrame:
        """Fetch page 1 of each listing, then the remaining pages in parallel.

        ``listings`` has the columns ``(feed_id, resource_name, base_url)``. Failed attempts are
        recorded too. Response ids continue after ``last_id``.
        """
        first_pages = self._run(
            listings.selectExpr("*", "1 AS page_no"),
            self._numbered_page,
            _RESPONSE_SCHEMA,
        )
        counts = page_counts(parse_responses(self._with_ids(first_pages, 0)))
        last_page_sql = (
            "last_page" if max_pages is None else f"least(last_page, {int(max_pages)})"
        )
        # Generate page numbers in blocks so that no single task expands an entire large listing.
        remaining = (
            listings.join(counts, LISTING_KEYS)
            .where(f"{last_page_sql} > 1")
            .selectExpr("*", f"explode(sequence(2, {last_page_sql}, 10000)) AS block")
            .repartition(self.connections, *LISTING_KEYS, "block")
            .selectExpr(
                *listings.columns,
                f"explode(sequence(block, int(least(block + 9999L, {last_page_sql})))) AS page_no",
            )
        )
        return self._with_ids(
            first_pages.union(
                self._run(remaining, self._numbered_page, _RESPONSE_SCHEMA)
            ),
            last_id,
        )

    def fetch_linked(self, listings: DataFrame, last_id: int = 0) -> DataFrame:
        """Like ``fetch_numbered``, but follow next-page links until one is null, fails or loops.

        Listings are fetched in parallel, but pages within a listing are sequential because each link
        comes from the previous page. Prefer ``fetch_numbered`` for large listings with numbered pages.
        """
        return self._with_ids(
            self._run(listings, self._linked_pages, _RESPONSE_SCHEMA), last_id
        )

    def _answers(self, url: str) -> Iterator[tuple[int | None, str | None]]:
        """Yield each attempt's status and body, retrying timeouts, throttling and server errors."""
        for attempt in range(self.attempts):
            time.sleep(self.pause * (2**attempt - 1))
            status, body = self.get(url, self.timeout)
            yield status, body
            if status is not None and status != 429 and status < 500:
                return

    def _copy(self, url: str, filesystem: FileSystem, path: str) -> None:
        for attempt in range(self.attempts):
            time.sleep(self.pause * (2**attempt - 1))
            try:
                with (
                    urlopen(url, timeout=self.timeout) as response,
                    filesystem.open_output_stream(path, compression=None) as output,
                ):
                    shutil.copyfileobj(response, output)
                    if output.tell() == int(
                        response.headers.get("Content-Length", output.tell())
                    ):
                        return
                    last_error = "the answer was cut short"
            except (OSError, HTTPException) as error:
                last_error = str(error)
        raise OSError(f"Could not download {url}: {last_error}")

    def _page(self, listing: dict, page_no: int, path: str) -> Iterator[dict]:
        for status, body in self._answers(listing["base_url"].rstrip("/") + path):
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            request = {**listing, "page_no": page_no, "url_path": path}
            yield {**request, "fetched_at": now, "http_status": status, "body": body}

    def _numbered_page(self, request: dict) -> Iterator[dict]:
        path = self.page_path % (request["resource_name"], request["page_no"])
        return self._page(request, request["page_no"], path)

    def _linked_pages(self, listing: dict) -> Iterator[dict]:
        path = self.page_path % (listing["resource_name"], 1)
        visited = set()
        # Only follow paths on the same server, so a response cannot redirect the job to another host.
        while isinstance(path, str) and path.startswith("/") and path not in visited:
            visited.add(path)
            attempts = list(self._page(listing, len(visited), path))
            yield from attempts
            path = (
                _parse_next_page_link(attempts[-1]["body"])
                if attempts[-1]["http_status"] == 200
                else None
            )

    def _run(
        self,
        requests: DataFrame,
        fetch: Callable[[dict], Iterable[dict]],
        schema: StructType,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    for response in fetch(request):
                        yield pa.RecordBatch.from_pylist([response], arrow_schema)

        add_package_to_worker_path(requests.sparkSession)
        repartitioned = requests.repartition(self.connections, *requests.columns)
        return materialize(repartitioned.mapInArrow(fetch_partition, schema))

    @staticmethod
    def _with_ids(responses: DataFrame, last_id: int) -> DataFrame:
        numbered = with_row_number(responses, ["fetched_at"], "_number")
        return numbered.selectExpr(
            f"_number + {int(last_id)} AS response_id", *responses.columns
        )


def _parse_next_page_link(body: str | None) -> object:
    try:
        return json.loads(body)["payload"]["next_page"]
    except (ValueError, KeyError, TypeError):
        return None
