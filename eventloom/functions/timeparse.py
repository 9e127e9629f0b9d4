"""Parsing of delivered creation times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time with a 'Z' or +hh:mm / -hh:mm offset and an optional
# fraction of up to six digits.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"


def parse_instant(text: Column | str) -> Column:
    """UTC instant of an ISO 8601 text with an explicit zone; null for anything else."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))
