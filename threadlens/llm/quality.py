"""Quality rules: a threshold table compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import documents, word_array

WINDOW = 5

# Common function words of the languages the stop-word rule covers.
STOP_WORDS = {
    "de": "der die das und in zu den von mit ist nicht auf für im dem sich auch als an ein eine es des",
    "en": "the of and to in is a that for it was on as with this be are by at from or have not you",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au ne pas il avec elle",
}


@dataclass(frozen=True)
class Rule:
    """A document fails when ``measure`` leaves [least, most].

    ``where`` limits the rule to the documents it is meant for.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    where: str = "true"


# Ratios of ordinary prose lie far inside these bounds; markup, tables cut
# into text, shouted adverts and looping text lie outside.
RULES = (
    Rule("word_length", "word_chars / n_words", least=2.0, most=15.0, where="n_words >= 20"),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    Rule("exclamations", "n_exclamations / n_words", most=0.3),
    Rule("capitals", "n_capitals / word_chars", most=0.4, where="n_words >= 20"),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.5),
    Rule("stop_words", "n_stop_words / n_words", least=0.02, where="n_words >= 50 and has_stop_list"),
)


def measure(docs: DataFrame, text: str = "text", lang: str | None = "lang") -> DataFrame:
    """Add the counts that rules read: words, symbols, lines, repetition.

    Null and blank texts have zero counts. Documents whose ``lang`` has no
    stop-word list (null included) are marked so that the stop-word rule
    leaves them alone; without a language column every list applies.
    Arrays are built in steps, so that each is computed once.
    """
    # Both cases as literals: cheaper than lower-casing every word.
    stop = sorted({form for words in STOP_WORDS.values() for w in words.split() for form in (w, w.capitalize(), w.upper())})
    has_list = F.lit(True) if lang is None else F.coalesce(F.col(lang).isin(*STOP_WORDS), F.lit(False))
    keys = F.expr(f"""
        CASE WHEN size(_hashes) <= {WINDOW} THEN array()
             ELSE transform(sequence(0, size(_hashes) - {WINDOW}),
                            i -> xxhash64({', '.join(f'_hashes[i + {k}]' for k in range(WINDOW))})) END""")
    # Only texts in which a window's hash comes twice compare the words.
    windows = F.expr(f"""
        CASE WHEN size(array_distinct(_keys)) = size(_keys) THEN array()
             ELSE sort_array(transform(sequence(1, size(_words) - {WINDOW - 1}),
                  i -> named_struct('w', array_join(slice(_words, i, {WINDOW}), ' '), 'at', i))) END""")
    repeated = F.expr("""
        sort_array(transform(filter(_windows, (x, k) ->
            (k > 0 AND _windows[greatest(k - 1, 0)].w = x.w) OR
            (k < size(_windows) - 1 AND _windows[least(k + 1, size(_windows) - 1)].w = x.w)), x -> x.at))""")
    covered = F.expr(f"""
        aggregate(_repeated, named_struct('n', 0L, 'last', {-WINDOW}),
                  (a, x) -> named_struct('n', a.n + least({WINDOW}, x - a.last), 'last', x), a -> a.n)""")
    return (docs.withColumns({
                "_words": word_array(text),
                # Symbols, exclamation marks and capitals, one by one.
                "_marks": F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"[#*$%&|<>!\p{Lu}]"), 0),
                "_lines": F.expr(f"filter(split(coalesce(`{text}`, ''), '\\n'), l -> l rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]')")})
            .withColumns({"_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
            .withColumns({"_keys": keys})
            .withColumns({"_windows": windows})
            .withColumns({"_repeated": repeated})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.size(F.filter("_marks", lambda m: m.isin(*"#*$%&|<>"))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": covered,
                "n_exclamations": F.size(F.filter("_marks", lambda m: m == "!")).cast("long"),
                "n_capitals": F.size(F.filter("_marks", lambda m: ~m.isin(*"#*$%&|<>!"))).cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*stop))).cast("long"),
                "has_stop_list": has_list})
            .drop("_words", "_marks", "_lines", "_hashes", "_keys", "_windows", "_repeated"))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression from the threshold table: true if all rules hold.

    A ratio over zero (a text without words) breaks no rule here.
    """
    def holds(rule: Rule) -> str:
        value = f"try_divide({', '.join(rule.measure.split(' / '))})"
        bounds = [f"{value} >= {rule.least}"] * (rule.least is not None) + [f"{value} <= {rule.most}"] * (rule.most is not None)
        return f"(NOT ({rule.where}) OR coalesce({' AND '.join(bounds)}, true))"

    return F.expr(" AND ".join(map(holds, rules)))


def quality_rules(docs: DataFrame, text: str = "text", lang: str | None = "lang",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every document and judge it.

    Adds the counts of ``measure``, ``base_failed`` (under 10 words, or over
    a fifth of the words in repeated 5-word windows) and ``kept``. Null,
    empty and blank texts have no words, so they fail. No rows are dropped,
    repeated rows are judged alike, and other columns pass through. A column
    named like one of the counts is replaced.
    """
    return (measure(docs, text, lang)
            .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def only_kept(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns.

    A filter on the verdict would be moved below the steps that build the
    word arrays, which would then be built anew for every word. A row number
    in the filter keeps it above them.
    """
    judged = quality_rules(docs).withColumn("_row", F.monotonically_increasing_id())
    return judged.where("kept AND _row >= 0").select(docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules(documents(spark, root).select("doc_id", "text", "lang")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
