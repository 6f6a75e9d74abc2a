"""Column expressions shared by the queries: keys, dates, scores and text rules."""

from rankmart.functions.keys import (book_key, date_id, natural_key, parse_date,
                                     parse_price, parse_timestamp, usable_isbn)
from rankmart.functions.text import normalized_publisher, title_sort_key

__all__ = [
    "book_key", "date_id", "natural_key", "parse_date", "parse_price", "parse_timestamp",
    "usable_isbn",
    "normalized_publisher", "title_sort_key",
]
