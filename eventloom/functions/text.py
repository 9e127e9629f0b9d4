"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slugify(name: Column | str) -> Column:
    """Storage-safe name: every character outside A-Z, a-z, 0-9 becomes '_', then lower case.

    Runs are not merged, so 'A--b é' becomes 'a__b__'.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, "[^A-Za-z0-9]", "_"))
