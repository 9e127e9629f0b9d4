"""The paged source's cursor walk and HTTP retries, with a stubbed HTTP client (no network)."""

import hashlib
import io
import json
import urllib.error
import urllib.parse
import urllib.request

import pytest
from pyspark.errors import StreamingQueryException

from eventloom.sources import paged_source
from eventloom.sources.paged_source import PagedRecordsReader, PagedRecordsStreamReader, stream_pages

# Made-up pages of one table and day, keyed by the offset sent.
PAGES = {
    None: {"records": [{"id": "r1", "fields": {"ID": "e1"}}], "offset": "p2"},
    "p2": {"records": [{"id": "r2", "fields": {"ID": "e2"}}], "offset": "p3"},
    "p3": {"records": [{"id": "r3", "fields": {"ID": "e3"}}]},
}


class FakeResponse(io.BytesIO):
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_walks_offsets_and_retries(monkeypatch):
    seen = []
    failures = {"p2": 2}

    def fake_urlopen(req, timeout=None):
        query = urllib.parse.parse_qs(urllib.parse.urlparse(req.full_url).query)
        offset = query.get("offset", [None])[0]
        seen.append((offset, req.get_header("Authorization"), query["filterByFormula"][0]))
        if failures.get(offset, 0) > 0:
            failures[offset] -= 1
            raise urllib.error.HTTPError(req.full_url, 429, "slow down", {}, None)
        return FakeResponse(json.dumps(PAGES[offset]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(paged_source.time, "sleep", lambda s: None)
    reader = PagedRecordsReader(
        {"tables": "Web events", "days": "2021-05-01", "base_url": "https://api.example.com/v0/base", "token": "made-up-token"}
    )
    (part,) = reader.partitions()
    rows = list(reader.read(part))
    assert [(r[3], r[4], r[6]) for r in rows] == [(1, None, 200), (2, "p2", 200), (3, "p3", 200)]
    assert [o for o, _, _ in seen] == [None, "p2", "p2", "p2", "p3"]
    assert all(h == "Bearer made-up-token" for _, h, _ in seen)
    assert seen[0][2] == 'AND(NOT(IS_BEFORE(CREATED_AT, "2021-05-01")), IS_BEFORE(CREATED_AT, "2021-05-02"))'


def test_concurrency_cap_groups_walks():
    reader = PagedRecordsReader({"tables": "A,B", "days": "2021-05-01,2021-05-02,2021-05-03", "max_concurrency": "2"})
    parts = reader.partitions()
    assert len(parts) == 2
    assert sorted(w for p in parts for w in p.walks) == sorted(
        (i, t, d) for i, (t, d) in enumerate((t, d) for t in "AB" for d in ["2021-05-01", "2021-05-02", "2021-05-03"])
    )


class Stub:
    """Answers from PAGES for every table and day, and notes what was asked."""

    def __init__(self):
        self.seen = []

    def fetch(self, table, day, offset):
        self.seen.append((day, table, offset))
        return 200, json.dumps(PAGES[offset])


def test_stream_offsets_name_table_day_and_cursor(monkeypatch):
    stub = Stub()
    monkeypatch.setattr(paged_source, "transport_for", lambda options: stub)
    options = {"tables": "B,A", "days": "2021-05-01", "pages_per_batch": "2"}
    reader = PagedRecordsStreamReader(options)
    at, batches = reader.initialOffset(), []
    while True:
        rows, end = reader.read(at)
        if end == at:
            break
        batches.append((at, end, [r[:5] for r in rows]))
        at = end
    assert [(r[1], r[3], r[4]) for _, _, rows in batches for r in rows] == [(t, n, o) for t in "AB" for n, o in [(1, None), (2, "p2"), (3, "p3")]]
    assert batches[0][1] == {"day": "2021-05-01", "table": "A", "page_no": 2, "cursor": "p3"}
    # A repeated batch has the same pages.
    assert all([r[:5] for r in reader.readBetweenOffsets(start, end)] == rows for start, end, rows in batches)
    # Later days are fetched after the end that was reached; nothing is fetched twice.
    stub.seen.clear()
    later = PagedRecordsStreamReader(options | {"days": "2021-05-02,2021-05-01", "pages_per_batch": "9"})
    assert len(list(later.read(at)[0])) == 6 and {day for day, _, _ in stub.seen} == {"2021-05-02"}


def save(folder, offset):
    at = folder / "source_table=web_events" / "request_day=2021-05-01" / f"key={hashlib.md5((offset or '').encode()).hexdigest()}"
    at.mkdir(parents=True)
    (at / "page.json").write_text(json.dumps(PAGES[offset]))


def test_stopped_stream_goes_on_with_the_next_page(spark, tmp_path):
    pages, out = tmp_path / "pages", str(tmp_path / "out")
    save(pages, None)
    save(pages, "p2")

    def fetch():
        found = stream_pages(spark, ["Web events"], ["2021-05-01"], pages_dir=str(pages), pages_per_batch=1)
        query = found.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).start(out)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return sorted((r.page_no, r.fetched_at) for r in spark.read.parquet(out).collect())

    with pytest.raises(StreamingQueryException, match="page 3 of 'Web events' on 2021-05-01"):
        fetch()
    before = sorted((r.page_no, r.fetched_at) for r in spark.read.parquet(out).collect())
    assert [n for n, _ in before] == [1, 2]
    save(pages, "p3")
    after = fetch()
    assert after[:2] == before and [n for n, _ in after] == [1, 2, 3]
