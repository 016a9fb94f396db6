"""Text and value expressions shared by every layer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# Whole-field texts that mean "no value" in the historical export.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a",
                  "#N/A", "<NA>")

# A decimal number as text: optional sign, digits with an optional
# fraction, optional exponent.  Anything else is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer as the staging loader reads it: spaces, sign, ASCII digits.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted Spark SQL column reference."""
    return "`" + name.replace("`", "``") + "`"


def once(value, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` reads it.

    A filter on a column is moved below the projection that defines it, and
    the column's expression is then copied to each place that reads it.  A
    lambda's argument is never copied.
    """
    return F.get(F.transform(F.array(col(value)), use), F.lit(0))


def fold(c) -> Column:
    """Case- and trailing-space-insensitive form used for comparisons.

    Mirrors a default SQL collation: lower-case, trailing U+0020 removed.
    """
    return F.lower(F.rtrim(col(c)))


def concat_text(title="title", selftext="selftext") -> Column:
    """Title, one space, body; a missing part counts as empty text."""
    return F.concat(F.coalesce(col(title), F.lit("")), F.lit(" "),
                    F.coalesce(col(selftext), F.lit("")))


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds to a timestamp, fractions rounded to the microsecond."""
    return F.timestamp_micros(F.round(col(c) * F.lit(1_000_000)).try_cast("bigint"))


def prefix_permalink(c, base: str) -> Column:
    """Site address followed by the path; a missing path gives the base."""
    return F.concat(F.lit(base), F.coalesce(col(c), F.lit("")))


def null_if_missing(c, tokens=MISSING_TOKENS) -> Column:
    """NULL where the whole text is one of the missing-value tokens.

    Given a column name, the test is compiled from SQL text in one step.
    """
    if isinstance(c, str) and tokens:
        ref = sql_name(c)
        listed = ", ".join(sql_string(t) for t in tokens)
        return F.expr(f"CASE WHEN NOT ({ref} IN ({listed})) THEN {ref} END")
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def parse_double(c) -> Column:
    """Decimal text to a double; NULL unless the text is a plain number."""
    c = col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_whole(c) -> Column:
    """Decimal text to a whole number, truncated toward zero."""
    return parse_double(c).try_cast("bigint")


def parse_integer_text(c) -> Column:
    """Signed ASCII integer text (spaces around allowed) to a BIGINT."""
    c = col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("bigint"))


def number_text(c) -> Column:
    """A double as the shortest decimal text that reads back exactly.

    Java prints small or large magnitudes in E-notation; those are
    re-rendered positionally with ``format_number``-free arithmetic on the
    decimal form so that ratios such as 0.0001 stay plain decimals.
    """
    c = col(c)
    plain = c.cast("string")
    # Below 1 a double's 17 digits may end beyond the 18th decimal place.
    decimal = F.when(F.abs(c) < 1, c.try_cast("decimal(38,37)").cast("string")).otherwise(
        c.try_cast("decimal(38,18)").cast("string"))
    as_decimal = F.regexp_replace(F.regexp_replace(decimal, "0+$", ""), r"\.$", ".0")
    return F.when(c.isNull(), None).when(
        plain.contains("E") & (F.abs(c) < F.lit(1e15)) & (F.abs(c) >= F.lit(1e-18)),
        as_decimal).otherwise(plain)
