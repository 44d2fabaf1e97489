"""Answers from delivered lines: from a table or text files, with invalid lines set aside."""

import pytest
from pyspark.sql import functions as F

from fjallstat.jobs import deliveries
from fjallstat.session import new_folder
from fjallstat.sources.feed import PRECIPITATION_FILE, STATIONS_FILE, TEMPERATURE_FILE
from fjallstat.sources.tables import Tables, table_path
from fjallstat.sources.text import tables_from_text
from tests.oracle import assert_matches_sql, assert_rows_match, job_sql

JOBS = ["climate_answers_from_delivered_files", "forecast_from_delivered_files"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_job_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(getattr(deliveries, name)(spark, data_dir), data_dir, job_sql(name))


@pytest.fixture(scope="module")
def text_dir(spark, sf001, tmp_path_factory):
    """The data folder made from delivered lines that were written as text files first, each with a broken line more."""
    lines, folder = Tables(spark, sf001).raw_lines.orderBy("line_id"), tmp_path_factory.mktemp("deliveries")
    files = {"temperature_lines": TEMPERATURE_FILE, "precipitation_lines": PRECIPITATION_FILE, "station_lines": STATIONS_FILE}
    for name, file_name in files.items():
        own = [r["line"] for r in lines.where(F.col("file") == file_name).collect()]
        (folder / name).write_bytes("".join(f"{line}\n" for line in [*own, "broken"]).encode())
    made = tables_from_text(spark, {name: str(folder / name) for name in files})
    Tables(spark, sf001).region_stations.write.parquet(table_path(made, "region_stations"))
    return made


@pytest.mark.parametrize("name", JOBS)
def test_text_files_give_the_same_answers(spark, sf001, text_dir, name):
    job = getattr(deliveries, name)
    assert_rows_match([tuple(r) for r in job(spark, text_dir).collect()], [tuple(r) for r in job(spark, sf001).collect()])


def test_invalid_lines_are_set_aside_with_a_reason(spark, text_dir):
    folder = new_folder(spark, "loaded")
    deliveries.climate_answers_from_delivered_files(spark, text_dir, folder=folder, first_year=1950, threshold=0.0)
    lines = Tables(spark, text_dir).raw_lines
    for name in (TEMPERATURE_FILE, PRECIPITATION_FILE):
        rejected = spark.read.parquet(f"{folder}/quarantine/{name}")
        assert rejected.where("reason IS NULL").count() == 0 < rejected.count()
        loaded = spark.read.parquet(f"{folder}/{name}").count()
        assert loaded + rejected.count() == lines.where(F.col("file") == name).count()


def test_lines_of_a_large_file_keep_their_order(spark, tmp_path):
    (tmp_path / "lines").write_text("".join(f"{i};{'x' * 90}\n" for i in range(40_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        lines = Tables(spark, tables_from_text(spark, {"station_lines": str(tmp_path / "lines")})).raw_lines
        found = [int(r["line"].split(";")[0]) for r in lines.orderBy("line_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == list(range(40_000))
