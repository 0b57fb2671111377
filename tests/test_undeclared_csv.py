"""CSV files without declared columns, on small files built here (made up for the tests) and against SQL."""

import pytest

from oracle import compare, duck
from test_loads import lines_df
from tollgate.plans import undeclared_csv


def test_types_follow_from_all_files(spark, tmp_path):
    lines = lines_df(spark, {
        "yellow_tripdata_2019-01-000.csv.gz": ["Id,when,Note.1,x", "1,2019-01-01 00:00:00,,7", "2,,,", "3,surplus,,1,1", ""],
        "yellow_tripdata_2019-02-000.csv.gz": ["X,ID,when", "1.5,99999999999999999999,2019-02-30 00:00:00", "-2,4,2019-02-03 10:00:00"],
        "yellow_tripdata_2019-03-000.csv.gz": ["id,empty"],
        "green_tripdata_2019-01-000.csv.gz": ["id", "N/A"],
    })
    got = {tuple(r)[:2]: tuple(r)[2:] for r in undeclared_csv.load_undeclared_csv(spark, lines, str(tmp_path)).collect()}
    assert got == {
        ("yellow", "id"): ("double", 4, 3, 1, 1, 0, 0), ("yellow", "when"): ("string", 3, 2, 0, 0, 1, 1),
        ("yellow", "note.1"): ("string", 0, 1, 0, 0, 0, 0), ("yellow", "x"): ("double", 3, 2, 1, 1, 0, 0),
        ("yellow", "empty"): ("string", 0, 1, 0, 0, 0, 0), ("green", "id"): ("string", 1, 1, 0, 0, 0, 1)}
    table = spark.read.parquet(f"{tmp_path}/yellow_tripdata")
    assert dict(table.dtypes) == {"id": "double", "when": "string", "note.1": "string", "x": "double", "empty": "string"}
    assert sorted(r.x for r in table.where("x IS NOT NULL").collect()) == [-2.0, 1.5, 7.0]
    assert [r.line for r in spark.read.parquet(f"{tmp_path}/yellow_set_aside").collect()] == ["3,surplus,,1,1"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, sf001, folder):
    data = sf001.replace("sf0.01", folder)
    compare(undeclared_csv.load_undeclared_csv_job(spark, data), duck(data), undeclared_csv.LOAD_UNDECLARED_CSV_SQL)
