"""Live paged record source as a Spark data source.

``spark.read.format("paged_records")`` fetches pages of one or more source
tables for one or more days. Each (table, day) is one input partition, so
the cursor walk of a day runs serially inside one task while days and tables
run in parallel on the executors; ``max_concurrency`` caps how many
partitions exist (walks then share tasks), which bounds the request rate
against the service.

``spark.readStream`` fetches the same pages a few at a time and remembers the table, day and cursor it has come to. A
stopped or failed fetch so goes on with the next page, also when later days have been added to its options since.

Rows have the schema of a saved pages table: ``page_id, source_table,
request_day, page_no, request_offset, fetched_at, http_status, body``.

Options:

* ``tables``: comma-separated table names; ``days``: comma-separated ISO dates.
* ``base_url`` and ``token`` for HTTP. Each request asks for records created
  in ``[day, day + 1)`` (a filter formula on ``CREATED_AT``) and passes the
  cursor as ``offset``. The token is sent as a bearer header and never logged;
  records outside the day are dropped again after the scan in any case.
* ``pages_dir`` instead of ``base_url``: read responses from files, laid out
  as ``<pages_dir>/source_table=<slug>/request_day=<day>/key=<md5 of offset>/``
  (one JSON body per line; the first page's offset is the empty string).
* ``pages_per_batch`` (default 20): how many pages a stream fetches at once. They pass through the driver, because only
  a page tells where the next one is.
* ``retries`` (default 5) and ``backoff_seconds`` (default 1.0) for HTTP
  statuses 429 and 5xx.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator
from itertools import islice

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition, SimpleDataSourceStreamReader

from eventloom.schemas import PAGES_SCHEMA


def slug(name: str) -> str:
    """Storage-safe name of a source table, as in :func:`eventloom.functions.slugify`."""
    return re.sub(r"[^A-Za-z0-9]", "_", name).lower()


class PageNotFetched(RuntimeError):
    """A page could not be fetched; the read fails, because the pages before it are not the whole day."""


class TablePartition(InputPartition):
    """Several (pair index, table, day) walks run one after another in one task."""

    def __init__(self, index: int, walks: list[tuple[int, str, str]]):
        super().__init__(index)
        self.walks = walks


class FileTransport:
    """Responses saved as files, keyed by table, day and request offset."""

    def __init__(self, pages_dir: str):
        if pages_dir.startswith("file:"):
            pages_dir = urllib.parse.urlparse(pages_dir).path
        self.pages_dir = pages_dir.rstrip("/")

    def fetch(self, table: str, day: str, offset: str | None) -> tuple[int, str | None]:
        import glob

        key = hashlib.md5((offset or "").encode()).hexdigest()
        pattern = f"{self.pages_dir}/source_table={slug(table)}/request_day={day}/key={key}/*"
        for path in sorted(glob.glob(pattern)):
            if path.rsplit("/", 1)[-1].startswith(("_", ".")):
                continue
            with open(path, encoding="utf-8") as fh:
                text = fh.read().strip()
            if text:  # a page saved several times has one response after another
                return 200, text[: json.JSONDecoder().raw_decode(text)[1]]
        return 404, None


class HttpTransport:
    """GET requests with a bearer token, retrying rate limits and server errors."""

    def __init__(self, base_url: str, token: str | None, retries: int, backoff: float):
        self.base_url = base_url.rstrip("/")
        self.token = token
        self.retries = retries
        self.backoff = backoff

    def fetch(self, table: str, day: str, offset: str | None) -> tuple[int, str | None]:
        start = dt.date.fromisoformat(day)
        # [day, day + 1): NOT(IS_BEFORE(...)) keeps an event at exactly midnight.
        formula = 'AND(NOT(IS_BEFORE(CREATED_AT, "{}")), IS_BEFORE(CREATED_AT, "{}"))'.format(
            start.isoformat(), (start + dt.timedelta(days=1)).isoformat()
        )
        params = {"filterByFormula": formula}
        if offset:
            params["offset"] = offset
        url = f"{self.base_url}/{urllib.parse.quote(table)}?{urllib.parse.urlencode(params)}"
        headers = {"Authorization": f"Bearer {self.token}"} if self.token else {}
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=60) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if err.code not in (429, 500, 502, 503, 504) or attempt == self.retries:
                    return err.code, None
            except urllib.error.URLError:
                if attempt == self.retries:
                    raise
            time.sleep(self.backoff * 2**attempt)
        return 599, None


def transport_for(options: dict) -> FileTransport | HttpTransport:
    if options.get("pages_dir"):
        return FileTransport(options["pages_dir"])
    return HttpTransport(options["base_url"], options.get("token"), int(options.get("retries", 5)), float(options.get("backoff_seconds", 1.0)))


def fetch_page(transport, page_id: int, table: str, day: str, page_no: int, offset: str | None) -> tuple[tuple, str | None]:
    """One page as a row, and the offset of the page after it (None for the last one)."""
    status, body = transport.fetch(table, day, offset)
    if status != 200 or body is None:
        raise PageNotFetched(f"page {page_no} of {table!r} on {day}: status {status}")
    fetched = dt.datetime.now(dt.timezone.utc)
    row = (page_id, table, dt.date.fromisoformat(day), page_no, offset, fetched, status, body)
    return row, json.loads(body).get("offset") or None


def _listed(options: dict, name: str) -> list[str]:
    return [x for x in options.get(name, "").split(",") if x]


class PagedRecordsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.tables, self.days = _listed(options, "tables"), _listed(options, "days")

    def partitions(self):
        walks = [(i, t, d) for i, (t, d) in enumerate((t, d) for t in self.tables for d in self.days)]
        n = min(len(walks), int(self.options.get("max_concurrency", len(walks) or 1))) or 1
        return [TablePartition(p, walks[p::n]) for p in range(n)]

    def read(self, partition: TablePartition) -> Iterator[tuple]:
        transport = transport_for(self.options)
        for walk, table, day in partition.walks:
            yield from self._walk(transport, walk, table, day)

    @staticmethod
    def _walk(transport, walk: int, table: str, day: str) -> Iterator[tuple]:
        """All pages of one table and day."""
        offset, page_no = None, 1
        while offset or page_no == 1:
            row, offset = fetch_page(transport, (walk << 32) + page_no, table, day, page_no, offset)
            yield row
            page_no += 1


class PagedRecordsStreamReader(SimpleDataSourceStreamReader):
    """Pages day by day and table by table; an offset names the last page read and the cursor of the next one."""

    def __init__(self, options: dict):
        self.transport = transport_for(options)
        self.tables = sorted(_listed(options, "tables"))
        self.walks = [(day, table) for day in sorted(_listed(options, "days")) for table in self.tables]
        self.pages_per_batch = int(options.get("pages_per_batch", 20))

    def initialOffset(self) -> dict:
        return {"day": "", "table": "", "page_no": 0, "cursor": None}

    def _pages(self, at: dict) -> Iterator[tuple[tuple, dict]]:
        """Every page after the offset ``at``, each with its own offset."""
        while True:
            day, table, page_no, cursor = at["day"], at["table"], at["page_no"] + 1, at["cursor"]
            if not cursor:
                day, table = next((walk for walk in self.walks if walk > (day, table)), (None, None))
                page_no = 1
            if day is None:
                return
            page_id = (dt.date.fromisoformat(day).toordinal() << 40) + (self.tables.index(table) << 32) + page_no
            row, cursor = fetch_page(self.transport, page_id, table, day, page_no, cursor)
            at = {"day": day, "table": table, "page_no": page_no, "cursor": cursor}
            yield row, at

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        found = list(islice(self._pages(start), self.pages_per_batch))
        return iter([row for row, _ in found]), found[-1][1] if found else start

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        """The pages of a batch that has to be repeated, fetched again."""
        last = (end["day"], end["table"], end["page_no"])
        if start == end:
            return
        for row, at in self._pages(start):
            yield row
            if (at["day"], at["table"], at["page_no"]) >= last:
                return


class PagedRecordsSource(DataSource):
    """Data source ``paged_records``: one partition per (table, day), cursor followed in the task."""

    @classmethod
    def name(cls) -> str:
        return "paged_records"

    def schema(self):
        return PAGES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedRecordsReader(self.options)

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return PagedRecordsStreamReader(self.options)


def register(spark) -> None:
    """Register the data source; its classes travel to the executors by value."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedRecordsSource)


def _with_options(reader, tables, days, options: dict):
    days = [d.isoformat() if isinstance(d, dt.date) else d for d in days]
    return reader.format("paged_records").options(tables=",".join(tables), days=",".join(days), **options)


def read_pages(spark, tables, days, **options):
    """Fetched pages of ``tables`` x ``days`` as a DataFrame shaped like a saved pages table."""
    register(spark)
    return _with_options(spark.read, tables, days, options).load()


def stream_pages(spark, tables, days, **options):
    """The same pages as a stream, which goes on after the last page of its checkpoint."""
    register(spark)
    return _with_options(spark.readStream, tables, days, options).load()
