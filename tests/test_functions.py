"""Column functions and log splitting on hand-made edge cases."""

from decimal import Decimal

from pyspark.sql import functions as F

from gigbook.functions import text as fx
from gigbook.plans.cleaning import validate_rows
from gigbook.sources.log import split_fields
from helpers import TAB, d, log_df


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_split_list_cases(spark):
    values = [None, "", " A , B ", "A,,B", ",A", "A, , ", ",", '""', '"Moss,Zinc"', "Zinc,", "Öl, Moss ", "A", " ,"]
    got = one_column(spark, values, fx.split_list)
    assert got == [None, None, [" A", "B "], ["A", "", "B"], ["", "A"], ["A"], [], [""], ["Moss", "Zinc"],
                   ["Zinc"], ["Öl", "Moss "], ["A"], []]


def test_parse_flag_cases(spark):
    got = one_column(spark, ["true", "TRUE", "True", "yes", "1", " true", "", None, "false"], fx.parse_flag)
    assert got == [True, True, True, False, False, False, False, False, False]


def test_parse_price_cases(spark):
    got = one_column(spark, ["15", "1.005", "1e2", "", None, "10,50", " 10", "9999.995", "12.505", "-1.005", ".5", "5."],
                     fx.parse_price)
    assert got == [Decimal("15.00"), Decimal("1.01"), Decimal("100.00"), None, None, None, None, None,
                   Decimal("12.51"), Decimal("-1.01"), Decimal("0.50"), Decimal("5.00")]


def test_parse_date_cases(spark):
    got = one_column(spark, ["3.4.2021", "03.04.2021", "2021-04-03", "31.02.2021", "", " 3.4.2021",
                             "001.1.2021", "2021-4-3", "29.02.2020", None], fx.parse_date)
    assert got == [d("2021-04-03")] * 3 + [None, None, None, None, None, d("2020-02-29"), None]


def test_format_date_patterns(spark):
    df = spark.createDataFrame([(d("2020-06-05"), p) for p in ["dd.MM.yyyy", "yyyy", "mm.yyyy", "DD/MM/YYYY", "dd-mm"]],
                               "dt date, p string")
    got = [r[0] for r in df.select(fx.format_date("dt", "p")).collect()]
    assert got == ["05.06.2020", "2020", "06.2020", "05/06/2020", "05-06"]


def test_placeholders_and_lines(spark):
    df = spark.createDataFrame([("", "Nordau"), ("Halle", "Nordau"), (" ", "X")], "v string, c string")
    assert [r[0] for r in df.select(fx.fill_placeholder("v", "c")).collect()] == ["?Nordau", "Halle", " "]
    masked = one_column(spark, ["?Nordau", "?Keller", "Halle"], fx.mask_placeholder)
    assert masked == ["", "", "Halle"]
    lists = spark.createDataFrame([(["Zinc", None],), (None,), ([],)], "a array<string>")
    assert [r[0] for r in lists.select(fx.join_list("a")).collect()] == ["Zinc, null", "", ""]
    cells = spark.createDataFrame([("a", "", None)], "x string, y string, z string")
    assert cells.select(fx.table_line("x", "y", "z")).first()[0] == "| a |  |  |"


def test_split_fields_keeps_empty_and_missing_apart(spark):
    lines = ["a" + TAB + "b", "", "1" + TAB * 9 + "x" + TAB + "y", "f0" + TAB + "f1\r"]
    rows = split_fields(log_df(spark, lines)).orderBy("line_no").collect()
    assert (rows[0].n_fields, rows[0].date_text, rows[0].city, rows[0].venue) == (2, "a", "b", None)
    assert (rows[1].n_fields, rows[1].date_text, rows[1].city) == (1, "", None)
    assert rows[2].n_fields == 9 and rows[2].note == TAB + "x" + TAB + "y"
    assert rows[3].city == "f1"


def good(date="01.02.2020", city="C", venue="V", bands="", canceled="", box="", pre="", pattern=""):
    return TAB.join([date, city, venue, bands, canceled, box, pre, pattern])


def test_validate_rows_first_rule(spark):
    lines = [
        good(),                              # 1 good
        good(box="10,50"),                   # 2 bad price
        good(pre=" 10"),                     # 3 bad price
        good(box="9999.995"),                # 4 price overflow
        good(date="31.02.2021"),             # 5 bad date
        good(date=""),                       # 6 bad date
        "",                                  # 7 too few fields
        TAB.join(["01.02.2020"] * 7),        # 8 too few fields (seven)
        good(city="x" * 256),                # 9 too long
        good(pattern="dd.mm.yyyy.dd.mm.y"),  # 10 too long (17)
        good(city="c" * 255, venue=""),      # 11 too long: placeholder has 256
        good(pattern="dd.MM.yyyy"),          # 12 good
        good(pattern="yyyyy"),               # 13 bad pattern
        good(bands="a, " + "b" * 256),       # 14 too long
        good(date="bad", box="x"),           # 15 bad date comes first
    ]
    got = dict(validate_rows(split_fields(log_df(spark, lines))).collect())
    assert got == {2: "bad price", 3: "bad price", 4: "price overflow", 5: "bad date", 6: "bad date",
                   7: "too few fields", 8: "too few fields", 9: "too long", 10: "too long", 11: "too long",
                   13: "bad pattern", 14: "too long", 15: "bad date"}
