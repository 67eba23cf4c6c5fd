from pyspark.sql import functions as F

from grainlens.functions.dates import parse_export_date, parse_market_date
from grainlens.functions.numbers import first_number, parse_number
from grainlens.functions.text import scrub_label, title_runs, trim_ws


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_title_runs_matches_word_title_case(spark):
    cases = {
        "y.s.r. kadapa(rural)": "Y.S.R. Kadapa(Rural)",
        "KALINAGAR GRAIN YARD": "Kalinagar Grain Yard",
        "rukaka APMC 2": "Rukaka Apmc 2",
        "o'neil": "O'Neil",
    }
    for raw, want in cases.items():
        assert _one(spark, title_runs, raw) == want


def test_trim_removes_tabs_and_no_break_spaces(spark):
    assert _one(spark, trim_ws, "\t Sukaka  ") == "Sukaka"


def test_scrub_label_deletes_non_printables_and_collapses_spaces(spark):
    assert _one(spark, scrub_label, " Kharif   \tseason ") == "Kharif season"
    assert _one(spark, scrub_label, " \t ") is None


def test_parse_number(spark):
    assert _one(spark, parse_number, "3,450.00") == 3450.0
    assert _one(spark, parse_number, "0") == 0.0
    assert _one(spark, parse_number, "NA") is None
    assert _one(spark, parse_number, "NaN") is None
    assert _one(spark, parse_number, "") is None


def test_parse_number_takes_decimal_text_only(spark):
    for text in ("3000d", "3000F", "0x1p3", "Infinity", "1e999", "12 t"):
        assert _one(spark, parse_number, text) is None
    assert [_one(spark, parse_number, x) for x in ("-.5", "1e3", "+7.")] == [-0.5, 1000.0, 7.0]


def test_first_number(spark):
    assert _one(spark, first_number, "Rs 3,450/-") == 3450.0
    assert _one(spark, first_number, "-3450") == -3450.0
    assert _one(spark, first_number, "--") is None


def test_market_dates_iso_then_day_first(spark):
    assert str(_one(spark, parse_market_date, "2024-01-05")) == "2024-01-05"
    assert str(_one(spark, parse_market_date, "05/01/2024")) == "2024-01-05"
    assert str(_one(spark, parse_market_date, "5/1/2024")) == "2024-01-05"
    assert _one(spark, parse_market_date, "31/02/2024") is None
    assert _one(spark, parse_market_date, "not reported") is None


def test_export_dates(spark):
    assert str(_one(spark, parse_export_date, "05-01-2024")) == "2024-01-05"
    assert str(_one(spark, parse_export_date, "5/1/2024 10:30")) == "2024-01-05"
    assert str(_one(spark, parse_export_date, "2024-01-05")) == "2024-01-05"
    assert _one(spark, parse_export_date, "--") is None
