"""Small text helpers used by rules and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_base_name(path: Column | str) -> Column:
    """The last segment of a path: the text after the last '/'."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]+)$", 1)


def landing_date(path: Column | str) -> Column:
    """The landing day: the ``yyyy-MM-dd`` folder of ``raw/<source>/<yyyy-MM-dd>/<file>``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.try_to_date(F.regexp_extract(c, r"/(\d{4}-\d{2}-\d{2})/[^/]+$", 1), "yyyy-MM-dd")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, NULL parts skipped; NULL when both are NULL."""
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return F.when(f.isNotNull() | l_.isNotNull(), F.concat_ws(" ", f, l_))


def normalized_status(c: Column | str) -> Column:
    """A payment status trimmed and lower-cased, for comparisons that ignore case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def digits_only(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"[^0-9]", "")
