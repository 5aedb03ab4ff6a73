"""Expressions for null handling, range checks, strings and SQL quoting."""

from __future__ import annotations

import operator
import re
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*names: str) -> Column:
    """Return true where all the columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def is_in(name: str, values: Iterable[str]) -> Column:
    """Return true where the column is in ``values``. Always false if ``values`` is empty."""
    values_sql = ", ".join(map(literal, values))
    return F.expr(f"{quoted(name)} IN ({values_sql})" if values_sql else "false")


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms, F.lit(0))


def null_outside_unit_range(name: str) -> Column:
    """Replace values outside [0, 1], including NaN, with null."""
    column_sql = quoted(name)
    return F.expr(
        f"CASE WHEN {column_sql} >= 0 AND {column_sql} <= 1 THEN {column_sql} END"
    )


def fill_null(name: str, default: bool | int | float | str) -> Column:
    """Replace nulls with ``default``, keeping the column name. Unlike ``fillna``, this preserves NaN."""
    return F.expr(f"coalesce({quoted(name)}, {literal(default)}) AS {quoted(name)}")


def ascii_upper(column: Column | str) -> Column:
    return F.translate(column, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(column: Column | str) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def has_tab_or_newline(*names: str) -> Column:
    """Return true where any of the columns contains a tab or line break, which is invalid in TSV."""
    conditions = (
        f"contains({name}, '\\{escape_char}')"
        for name in names
        for escape_char in "tnr"
    )
    return F.expr(" OR ".join(conditions))


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def quoted(name: str) -> str:
    """Backtick-quote an arbitrary column name so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: bool | int | float | str | None) -> str:
    """Format a value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)
