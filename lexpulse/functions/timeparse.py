"""Parsing of mixed-format timestamp text into UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, 'T' or space, time, optional fraction of up to six digits,
# then 'Z', a +hh:mm / -hh:mm offset, or nothing (meaning UTC). A line feed may not follow.
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_utc_text(c: Column | str) -> Column:
    """Instant for text in the accepted forms, applying any offset; else null.

    Text without a zone is read in the session time zone, which the readers pin
    to UTC, so it means UTC.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(UTC_TEXT_PATTERN), F.try_to_timestamp(col))
