"""Sources: stored tables, saved response pages and the live paged source."""

from eventloom.sources.tables import read_table, read_or_empty
from eventloom.sources.pages import distinct_pages, unwrap_pages

__all__ = ["read_table", "read_or_empty", "distinct_pages", "unwrap_pages"]
