"""Column expressions against hand-derived cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from threadlens.functions.calendar import iso_weekday, utc_date, utc_hour, utc_month
from threadlens.functions.extract import extract_mileage, extract_model, extract_year, load_models
from threadlens.functions.taxonomy import (classify_keywords, load_taxonomy, split_labels,
                                           with_categories)
from threadlens.functions.text import (concat_text, epoch_to_timestamp, fold, null_if_missing,
                                       number_text, parse_double, parse_integer_text, parse_whole)
from threadlens.operators.clean import mask_sentinel


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_concat_text_keeps_spaces_and_nulls(spark):
    df = spark.createDataFrame([("a", "b"), (None, None), ("a ", None), (None, " b")],
                               "title string, selftext string")
    got = [r[0] for r in df.select(concat_text()).collect()]
    assert got == ["a b", " ", "a  ", "  b"]


def test_epoch_to_timestamp_keeps_micros(spark):
    df = one_col(spark, [1704067200.0, 1704067200.123456, None], "double")
    got = [r[0] for r in df.select(epoch_to_timestamp("v")).collect()]
    assert got[0] == dt.datetime(2024, 1, 1)
    assert got[1] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert got[2] is None


@pytest.mark.parametrize("text,expected", [
    ("2018 R3 leak at 85,000 miles", "Leaks"),
    (" ", "Uncategorized"),
    ("my engine broke", "Uncategorized"),
    ("OIL LEAK", "Engine, Leaks"),
    ("never", "Charging"),
    ("trim", "Wheels, Tires, Alignment"),
    ("20″ wheels", "Wheels, Tires, Alignment"),
    ("20\" wheels", "Uncategorized"),
    ("app update", "Dealer, Infotainment"),
    ("fan and a/c", "Climate"),
    ("battery rpm", "Engine, Charging"),
])
def test_classify_keywords(spark, taxonomy_df, text, expected):
    tax = load_taxonomy(taxonomy_df)
    df = one_col(spark, [text])
    got = with_categories(df, "v", tax).collect()[0]["categories"]
    assert got == expected


def test_classify_laws(spark, taxonomy_df):
    tax = load_taxonomy(taxonomy_df)
    texts = ["Battery died", "rim scratched", "random words", "EV update app"]
    df = one_col(spark, texts)
    lower = [r[0] for r in df.select(classify_keywords(F.lower("v"), tax)).collect()]
    upper = [r[0] for r in df.select(classify_keywords(F.lower(F.upper("v")), tax)).collect()]
    assert lower == upper  # case of the text does not matter
    longer = [r[0] for r in df.select(classify_keywords(F.lower(F.concat("v", F.lit(" misfire"))), tax)).collect()]
    for a, b in zip(lower, longer):
        if a != "Uncategorized":
            assert set(a.split(", ")) <= set(b.split(", "))  # adding text never removes


def test_split_labels_splits_comma_names(spark):
    df = one_col(spark, ["Wheels, Tires, Alignment, Engine", " a ,, b", ""])
    got = [r[0] for r in df.select(split_labels("v")).collect()]
    assert got == [["Wheels", "Tires", "Alignment", "Engine"], ["a", "b"], []]


@pytest.mark.parametrize("text,expected", [
    ("R5 or R3", "R3"),
    ("Nova GT", "Nova"),
    ("RV5", "RV5"),
    ("my rv5 is great", "RV5"),
    ("xe-Volt", None),
    ("(e-volt)", "e-Volt"),
    ("R3_", None),
    ("ér3", None),
    ("R3 x", "R3"),
    ("nothing here", None),
])
def test_extract_model(spark, models_df, text, expected):
    models = load_models(models_df)
    got = one_col(spark, [text]).select(extract_model("v", models)).collect()[0][0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("2018 R3", 2018), ("1979 or 2030", None), ("1980 or 2029", 1980),
    ("120000 miles", 2000), ("19855", 1985), ("no year", None), ("٢٠١٨", None),
])
def test_extract_year(spark, text, expected):
    assert one_col(spark, [text]).select(extract_year("v")).collect()[0][0] == expected


@pytest.mark.parametrize("text,expected", [
    ("at 85,000 miles", 85000), ("45K", 45000), ("1.5k", 5000),
    ("120,000 km", 120000000), ("5 minutes", 5), ("1,234,567 miles", 234567),
    ("R4 key", 4000), ("300 mi", 300), ("nothing", None), ("999,999k", 999999000),
])
def test_extract_mileage(spark, text, expected):
    assert one_col(spark, [text]).select(extract_mileage("v")).collect()[0][0] == expected


def test_fold_and_mask(spark):
    df = one_col(spark, ["[deleted]", "[Deleted]", "[DELETED]  ", " [deleted]", "[removed]", None, "bob"])
    got = [r[0] for r in df.select(mask_sentinel("v")).collect()]
    assert got == ["n/a", "n/a", "n/a", " [deleted]", "[removed]", None, "bob"]
    assert one_col(spark, ["AbC  "]).select(fold("v")).collect()[0][0] == "abc"


def test_number_parsing(spark):
    df = one_col(spark, ["1673132299.0", "1673132299", "1.6e9", "abc", "-1.0", "12.0", "1.5d", " 7 ", "+3"])
    rows = df.select(parse_double("v"), parse_whole("v"), parse_integer_text("v")).collect()
    assert [r[0] for r in rows] == [1673132299.0, 1673132299.0, 1.6e9, None, -1.0, 12.0, None, None, 3.0]
    assert [r[1] for r in rows] == [1673132299, 1673132299, 1600000000, None, -1, 12, None, None, 3]
    assert [r[2] for r in rows] == [None, 1673132299, None, None, None, None, None, 7, 3]


def test_null_if_missing(spark):
    df = one_col(spark, ["", "NA", "n/a", "None", "x", " NA", None])
    got = [r[0] for r in df.select(null_if_missing("v")).collect()]
    assert got == [None, None, None, None, "x", " NA", None]


def test_number_text_round_trips(spark):
    vals = [0.94, 1.0, 0.0001, 0.1 + 0.2, 0.0]
    got = [r[0] for r in one_col(spark, vals, "double").select(number_text("v")).collect()]
    assert got[0] == "0.94" and got[2] == "0.0001"
    assert [float(g) for g in got] == vals


def test_calendar_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 30),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = df.select(utc_date("ts"), utc_month("ts"), utc_hour("ts")).collect()[0]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df2 = spark.createDataFrame([(1711927800,)], "e long").select(F.timestamp_seconds("e").alias("ts"))
        shifted = df2.select(utc_date("ts"), utc_month("ts"), utc_hour("ts")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(base) == (dt.date(2024, 3, 31), dt.date(2024, 3, 1), 23)
    assert tuple(shifted) == tuple(base)
    wd = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in wd.select(iso_weekday("d")).collect()] == [1, 7]


def test_sql_text_and_column_paths_agree(spark):
    # Keywords and models with quotes, backslashes and non-ASCII text.
    kw = spark.createDataFrame(
        [("Quote's", 1, "it's", 1), ("Slash", 2, "a\\b", 1), ("Inch", 3, "20″", 1),
         ("Pct", 4, "100%", 1), ("Under", 5, "_x", 1)],
        "category string, category_rank int, keyword string, keyword_rank int")
    taxonomy = load_taxonomy(kw)
    models = ("R3", "e-Volt", "A\\B", "O'Neil")
    texts = ["it's 20″ rims", "a\\b and R3", "100% e-volt", "o'neil a\\b", "_x r3_", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string").withColumn("low", F.lower("v"))
    out = df.select(
        classify_keywords("low", taxonomy).alias("sql_cat"),
        classify_keywords(F.col("low"), taxonomy).alias("col_cat"),
        extract_model("v", models, "low").alias("sql_model"),
        extract_model(F.col("v"), models, F.col("low")).alias("col_model")).collect()
    assert [r.sql_cat for r in out] == [r.col_cat for r in out]
    assert [r.sql_model for r in out] == [r.col_model for r in out]
    assert out[0].sql_cat == "Quote's, Inch"
    assert out[1].sql_model == "R3"
    assert out[3].sql_model == "A\\B"


def test_join_labels_round_trips_split(spark):
    from threadlens.functions.taxonomy import join_labels
    df = spark.createDataFrame([(["Engine", "Wheels, Tires"],), ([],)], "labels array<string>")
    out = [r[0] for r in df.select(join_labels("labels")).collect()]
    assert out == ["Engine, Wheels, Tires", ""]


def test_missing_tokens_sql_and_column_paths_agree(spark):
    from threadlens.functions.text import MISSING_TOKENS
    values = list(MISSING_TOKENS) + [None, " NA", "na", "it's", "a\\b", "None "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(null_if_missing("v").alias("a"), null_if_missing(F.col("v")).alias("b")).collect()
    assert [r.a for r in out] == [r.b for r in out]
    assert [r.a for r in out][:len(MISSING_TOKENS) + 1] == [None] * (len(MISSING_TOKENS) + 1)
    assert [r.a for r in out][len(MISSING_TOKENS) + 1:] == [" NA", "na", "it's", "a\\b", "None "]


def test_numbers_end_where_the_text_ends(spark):
    from threadlens.functions.text import number_text, parse_double, parse_integer_text
    df = spark.createDataFrame([("123\n",), ("123",)], "t string")
    assert [tuple(r) for r in df.select(parse_double("t"), parse_integer_text("t")).collect()] == [(None, None), (123.0, 123)]
    small = spark.createDataFrame([(0.0008447179488895173,), (1.5e-9,), (0.5,)], "x double")
    assert all(r[0] == float(r[1]) and "E" not in r[1] for r in small.select("x", number_text("x")).collect())


def test_a_filter_on_categories_lowers_the_text_once_per_reading(spark, taxonomy_df):
    rows = with_categories(one_col(spark, ["misfire"]), "v", load_taxonomy(taxonomy_df))
    plan = rows.where("categories != 'Uncategorized'")._jdf.queryExecution().optimizedPlan().toString()
    # One for the filter, one for the column.
    assert plan.count("lower(") <= 2


def test_a_filter_on_categories_does_not_repeat_the_keyword_search(spark, taxonomy_df):
    rows = with_categories(one_col(spark, ["misfire"]), "v", load_taxonomy(taxonomy_df))
    plan = rows.where("categories != 'Uncategorized'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 1


def test_missing_texts_and_overlapping_keywords(spark):
    from threadlens.functions.taxonomy import category_hits
    keywords = spark.createDataFrame([("Leaks", 2, "leak", 1), ("Engine", 1, "oil leak", 1), ("Body", 3, "kit", 1)],
                                     "category string, category_rank int, keyword string, keyword_rank int")
    texts = one_col(spark, ["oil leakit", None, ""])
    rows = texts.select(category_hits("v", load_taxonomy(keywords)), classify_keywords("v", load_taxonomy(keywords))).collect()
    assert [tuple(r) for r in rows] == [(["Engine", "Leaks", "Body"], "Engine, Leaks, Body"), ([], "Uncategorized"), ([], "Uncategorized")]


def test_one_search_finds_categories_and_models(spark, taxonomy_df, models_df):
    from threadlens.plans.pipeline import with_tags

    taxonomy, models = load_taxonomy(taxonomy_df), load_models(models_df)
    texts = ["R5 or R3 misfire", "my rv5 update", "xe-Volt battery", "R3_ then Nova GT", "ΟΔΟΣ (E-VOLT) fan", "nothing here", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    tagged = with_tags(df, "v", taxonomy, models)
    apart = with_categories(df, "v", taxonomy).withColumn("car_model", extract_model("v", models))
    assert tagged.columns == apart.columns
    assert sorted(tagged.collect(), key=str) == sorted(apart.collect(), key=str)
    assert [r.car_model for r in with_tags(df, "v", taxonomy, ()).collect()] == [None] * len(texts)

    # No text is searched again for each model.
    plan = tagged._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "array_contains(" in plan and "contains(" not in plan.replace("array_contains(", "")
