"""File scans on small files written by the tests (contents made up for the tests)."""

import gzip
import json

import pytest

from tollgate.sources import files

HEADER = "VendorID,tpep_pickup_datetime,PULocationID,fare_amount"


def write(path, text, zipped=False):
    if zipped:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        path.write_text(text)
    return str(path)


def test_inferred_and_typed_gzip_csv(spark, tmp_path):
    p = write(tmp_path / "a.csv.gz", HEADER + "\n1,2019-01-01 10:00:00,5,7.5\n2,2019-01-01 11:00:00,6,8\n", True)
    df = files.scan_csv_inferred(spark, p)
    assert df.count() == 2 and dict(df.dtypes)["fare_amount"] == "double"
    typed = files.scan_csv_typed(spark, p, {"VendorID": "string", "PULocationID": "bigint"})
    assert dict(typed.dtypes)["VendorID"] == "string" and dict(typed.dtypes)["PULocationID"] == "bigint"


def test_by_name_binds_reordered_columns_and_rejects_bad_values(spark, tmp_path):
    p = write(tmp_path / "b.csv", "fare_amount,PULocationID,VendorID\n7.5,5,1\n")
    cols = [("VendorID", "string"), ("PULocationID", "int"), ("fare_amount", "double")]
    assert files.scan_csv_by_name(spark, p, cols).first() == ("1", 5, 7.5)
    bad = write(tmp_path / "c.csv", "fare_amount,PULocationID,VendorID\nN/A,5,1\n")
    with pytest.raises(Exception):
        files.scan_csv_by_name(spark, bad, cols).collect()
    with pytest.raises(ValueError):
        files.scan_csv_by_name(spark, p, cols + [("total_amount", "double")])


def test_external_positional_ignores_surplus_field(spark, tmp_path):
    p = write(tmp_path / "d.csv", HEADER + "\n1,2019-01-01 10:00:00,5,7.5,extra\n2,2019-01-01 11:00:00,6\n")
    cols = [("VendorID", "string"), ("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "bigint"),
            ("fare_amount", "decimal(38,9)")]
    rows = sorted(files.scan_csv_external(spark, p, cols).collect())
    assert rows[0].PULocationID == 5 and float(rows[0].fare_amount) == 7.5 and rows[1].fare_amount is None


def test_parquet_by_name_widens_and_fills(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "a bigint, b bigint").write.parquet(str(tmp_path / "p1"))
    spark.createDataFrame([(1.5,)], "a double").write.parquet(str(tmp_path / "p2"))
    df = files.scan_parquet_by_name(spark, [str(tmp_path / "p1"), str(tmp_path / "p2")])
    assert dict(df.dtypes) == {"a": "double", "b": "bigint"}
    assert sorted(df.collect(), key=lambda r: r.a) == [(1.0, 2), (1.5, None)]


def test_json_records_and_envelope(spark, tmp_path):
    p = write(tmp_path / "r.json", json.dumps([{"brand": "A", "price": 1}, {"price": 2}], indent=2))
    assert files.scan_json_records(spark, p).count() == 2
    df = spark.createDataFrame([('{"products": [{"brand": null}, {"price": 3}]}',), ("{bad",)], "body string")
    out = files.unnest_json_envelope(df, "body").collect()
    assert len(out) == 2 and "brand" in out[0].element and out[0].element["brand"] is None


def test_seed_keeps_na_texts(spark, tmp_path):
    p = write(tmp_path / "z.csv", 'LocationID,Borough,Zone,service_zone\n'
                                  '264,"Unknown","NV","N/A"\n265,"Unknown","NA","N/A"\n57,,"X","Y"\n')
    rows = {r.locationid: r for r in files.load_seed(spark, p).collect()}
    assert (rows[265].zone, rows[265].service_zone, rows[264].zone) == ("NA", "N/A", "NV")
    assert rows[57].borough is None
    assert files.row_count(files.preview(files.load_seed(spark, p), 2, ["locationid"])) == 2


def test_by_name_follows_each_files_own_header(spark, tmp_path):
    write(tmp_path / "a.csv", "VendorID,fare_amount\n1,7.5\n")
    write(tmp_path / "b.csv.gz", "fare_amount,VendorID,note\n8.5,2,x\n", True)
    got = files.scan_csv_by_name(spark, str(tmp_path), [("VendorID", "int"), ("fare_amount", "double")]).collect()
    assert sorted(map(tuple, got)) == [(1, 7.5), (2, 8.5)]


def test_forced_types_reject_bad_values(spark, tmp_path):
    p = write(tmp_path / "a.csv", "VendorID,fare_amount\n1,7.5\nx,8\n")
    with pytest.raises(Exception):
        files.scan_csv_typed(spark, p, {"VendorID": "int"}).collect()


def test_landed_lines_are_numbered_in_each_file(spark, tmp_path):
    texts = {f"f{k}.csv.gz": [f"h{k}", *[f"{k}-{i}" for i in range(k)], ""] for k in range(6)}
    (tmp_path / "in").mkdir()
    for name, lines in texts.items():
        write(tmp_path / "in" / name, "".join(x + "\n" for x in lines), True)
    got = files.landed_lines(spark, str(tmp_path / "in"), str(tmp_path / "store")).collect()
    assert sorted(map(tuple, got)) == sorted((n, i, x) for n, lines in texts.items() for i, x in enumerate(lines, 1))
