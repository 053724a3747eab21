"""Text predicates. "Empty" means '' or NULL throughout the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty(c) -> Column:
    """True when the value is NULL or ''. Never NULL itself."""
    c = col(c)
    return c.isNull() | (c == "")


def is_set(c) -> Column:
    """True when the value is neither NULL nor ''. Never NULL itself."""
    c = col(c)
    return c.isNotNull() & (c != "")


def flag(c: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(c, F.lit(False))


def nz(c) -> Column:
    """NULL text as ''."""
    return F.coalesce(col(c), F.lit(""))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, form feed, vertical tab)."""
    return F.regexp_replace(col(c), r"^[\s]+|[\s]+$", "")
