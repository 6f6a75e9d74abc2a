"""Text rules for sorting titles and comparing publisher spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_sort_key(title) -> Column:
    """Title upper-cased with everything but letters (any script) and digits removed.

    Sorting on it ignores spaces and punctuation, so ``ABLE`` sorts before
    ``A LAMP`` and ``A ZOO``.
    """
    title = F.col(title) if isinstance(title, str) else title
    return F.regexp_replace(F.upper(title), r"[^\p{L}\p{Nd}]", "")


def normalized_text(text) -> Column:
    """Text trimmed, inner white-space runs collapsed, lower-cased (accents and punctuation kept)."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def normalized_publisher(publisher) -> Column:
    """Publisher text as spellings are compared: see ``normalized_text``."""
    return normalized_text(publisher)


def author_names(author) -> Column:
    """The names of an author text such as ``A. Writer and B. Writer``, as an array without empty ones."""
    author = F.col(author) if isinstance(author, str) else author
    names = F.transform(F.split(author, r"(?i)\s(?:and|with)\s"), normalized_text)
    return F.filter(names, lambda name: name != "")
