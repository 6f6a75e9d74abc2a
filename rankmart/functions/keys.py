"""Book keys, date keys and strict parsing of delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing ISBN in delivered data.
PLACEHOLDER_ISBNS = ("", "None")

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_isbn(c) -> Column:
    """The ISBN text, or null where it is null, empty or the placeholder ``None``."""
    c = _col(c)
    return F.when(~c.isin(*PLACEHOLDER_ISBNS), c)


def natural_key(isbn13, isbn10) -> Column:
    """A book's natural key: its ISBN-13, else its ISBN-10, ignoring placeholders."""
    return F.coalesce(usable_isbn(isbn13), usable_isbn(isbn10))


def book_key(key) -> Column:
    """Surrogate key: the first 15 hex digits of the MD5 of the key's UTF-8 bytes.

    Sixty bits always fit a positive long, and the value is the same in every
    process and engine, so reloading a document yields the same keys.
    """
    return F.conv(F.substring(F.md5(_col(key)), 1, 15), 16, 10).cast("long")


def date_id(d) -> Column:
    """``2022-01-09`` as the integer ``20220109``."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def parse_date(s) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null for anything else or an impossible date."""
    s = _col(s)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def parse_timestamp(s) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; null otherwise."""
    s = _col(s)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def parse_price(s) -> Column:
    """A price given as text or as a number, as a double; null if it does not parse."""
    return _col(s).try_cast("double")


def epoch_day(d) -> Column:
    """Days since 1970-01-01, for ordering dates inside aggregation keys."""
    return F.datediff(_col(d), F.lit("1970-01-01").cast("date"))


def epoch_second(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp, without any zone shift."""
    ts = _col(ts)
    return (epoch_day(F.to_date(ts)).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("long"))
