"""Text results come back as they were written."""

from fjallstat.session import new_folder
from fjallstat.sources.sinks import format_lines, read_text_result, write_text


def test_text_results_keep_blanks_nulls_and_separators(spark):
    rows = [(1, " 7 "), (2, ""), (3, None), (4, "a;b"), (5, 'say "x"; '), (6, "\ttab")]
    df = spark.createDataFrame(rows, "id int, station string")
    back = read_text_result(spark, write_text(df, new_folder(spark, "text")), df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_a_null_field_keeps_its_place(spark):
    df = spark.createDataFrame([("04:00:00", None, 1.5)], "hour string, prediction double, other double")
    assert format_lines(df, df.columns).first()["line"] == "04:00:00\t\t1.5"
