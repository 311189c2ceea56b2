"""Column expressions for timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )
