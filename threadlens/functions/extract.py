"""Model, year and mileage extraction from free text, as regex expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

from .text import col, once, sql_name, sql_string

MAX_MODELS = 5_000

# Year: four ASCII digits reading 1980-2029, no word boundaries.
YEAR_PATTERN = r"(19[89][0-9]|20[0-2][0-9])"
# Mileage: a number of up to 3+3 digits with an optional comma, optional
# white space, then miles / mi / k, case-insensitive.  (?U) makes \s cover
# Unicode white space; digits stay ASCII through the explicit class.
MILEAGE_PATTERN = r"(?iU)([0-9]{1,3},?[0-9]{0,3})\s?(miles|mi|k)"
# Letters, digits and underscore in Unicode: the "word" characters that may
# not touch a model name.
_WORD = r"[\p{L}\p{N}_]"


def load_models(models: DataFrame, max_models: int = MAX_MODELS) -> tuple[str, ...]:
    """Model names ordered by priority (1 first) from a (model, priority) table."""
    rows = models.select("model", "priority").limit(max_models + 1).collect()
    if len(rows) > max_models:
        raise ValueError(f"model dictionary has more than {max_models} rows")
    return tuple(r["model"] for r in sorted(rows, key=lambda r: (r["priority"], r["model"])))


def model_pattern(model: str) -> str:
    """Whole-word, case-insensitive pattern for one dictionary entry."""
    return rf"(?iu)(?<!{_WORD}){re.escape(model)}(?!{_WORD})"


def extract_model(text, models: tuple[str, ...], lowered=None) -> Column:
    """First entry by priority that occurs as a whole word; NULL otherwise.

    An ordered ``coalesce`` of one test per entry: priority decides, not
    position in the text, and evaluation stops at the first hit.  Each
    regex runs only after a cheap ``contains`` on the lower-cased text finds
    the entry, so most posts never reach the regex engine.  ``lowered`` may
    pass an already lower-cased copy of the text.  Given column names, the
    expression is compiled from SQL text in one step.
    """
    if not models:
        return F.lit(None).cast("string")
    if isinstance(text, str) and (lowered is None or isinstance(lowered, str)):
        low = sql_name(lowered) if lowered else f"lower({sql_name(text)})"
        tests = ", ".join(
            f"CASE WHEN contains(x.low, {sql_string(m.lower())}) AND x.text RLIKE "
            f"{sql_string(model_pattern(m))} THEN {sql_string(m)} END" for m in models)
        first = f"coalesce({tests})" if len(models) > 1 else tests
        return F.expr(f"get(transform(array(named_struct('text', {sql_name(text)}, 'low', {low})), x -> {first}), 0)")
    text = col(text)
    both = F.struct(text.alias("text"), (F.lower(text) if lowered is None else col(lowered)).alias("low"))
    return once(both, lambda x: F.coalesce(*[
        F.when(x["low"].contains(F.lit(m.lower())) & x["text"].rlike(model_pattern(m)), F.lit(m)) for m in models]))


def extract_model_among(text: str, found: str, models: tuple[str, ...]) -> Column:
    """As ``extract_model``, where the column ``found`` has the places in ``models`` of those the text contains.

    Most texts contain none, and then nothing is tested.
    """
    if not models:
        return F.lit(None).cast("string")
    tests = ", ".join(f"CASE WHEN array_contains({found}, {place}) AND {sql_name(text)} RLIKE "
                      f"{sql_string(model_pattern(m))} THEN {sql_string(m)} END" for place, m in enumerate(models))
    return F.expr(f"CASE WHEN size({found}) > 0 THEN coalesce({tests}, NULL) END")


def extract_year(text) -> Column:
    """Leftmost year 1980-2029 written as four ASCII digits."""
    return F.regexp_extract(col(text), YEAR_PATTERN, 1).try_cast("int")


def extract_mileage(text) -> Column:
    """Leftmost number followed by miles, mi or k; k scales by 1,000.

    The text is searched once; number and unit come from the short match.
    """
    def miles(found: Column) -> Column:
        value = F.regexp_replace(F.regexp_extract(found, MILEAGE_PATTERN, 1), ",", "").try_cast("int")
        unit = F.lower(F.regexp_extract(found, MILEAGE_PATTERN, 2))
        return F.when(unit == "k", value * F.lit(1000)).otherwise(value)

    return once(F.regexp_extract(col(text), MILEAGE_PATTERN, 0), miles)
