"""Jobs without reference SQL: laws, round trips and restarts."""

import shutil

import duckdb
from wardlens.sources.csv import read_admissions_csv
from wardlens.schema import RAW_COLUMNS


def test_csv_columns_in_any_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Hospital,Age,Notes,Name\nNorth,30,n,Ann\nSouth,old,n,Bo\n")
    got = read_admissions_csv(spark, str(tmp_path / "a.csv"))
    assert got.columns == RAW_COLUMNS
    assert [(r.name, r.age, r.hospital, r.doctor) for r in got.collect()] == [("Ann", 30, "North", None), ("Bo", None, "South", None)]


def test_identity_links_case_and_titles(spark):
    from wardlens.operators.identity import resolve_patients

    rows = [("Mr. Ann_Lee", "Male", "A+"), ("ann  lee jr.", "male ", "a+"), ("ANN LEE", "Male", "A+"), ("Bo Lee", "Male", "A+")]
    df = spark.createDataFrame(rows, "name string, gender string, blood_type string")
    got = {r.name: r.person_id for r in resolve_patients(df).collect()}
    assert got["Mr. Ann_Lee"] == got["ann  lee jr."] == got["ANN LEE"] != got["Bo Lee"]
