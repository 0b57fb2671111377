"""Parsing landed CSV text and the insert-only loads, on small files built here (made up for the tests)."""

import gzip

import pytest

from tollgate.plans import landing, loads

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")


def line(pickup="2019-01-05 10:00:00", fare="7.50", vendor="2", pu="10"):
    return f"{vendor},{pickup},2019-01-05 10:20:00,1,2.50,1,N,{pu},20,1,{fare},0.50,0.50,1.00,0.00,0.30,9.80,2.50"


def lines_df(spark, files):
    rows = []
    for name, body in files.items():
        for i, text in enumerate(body, start=1):
            rows.append((name, i, text))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_row_twice_in_file_then_file_loaded_twice(spark, tmp_path):
    lines = lines_df(spark, {"yellow_tripdata_2019-01-000.csv.gz": [HEADER, line(), line(), ""]})
    target = str(tmp_path / "t")
    first = loads.load_month(spark, lines, target, "yellow", "2019-01")
    second = loads.load_month(spark, lines, target, "yellow", "2019-01")
    assert (first.audit.rows_added, second.audit.rows_added) == (2, 0)
    row = spark.read.parquet(target).first()
    assert row.filename == "yellow_tripdata_2019-01-000.csv" and row.fare_amount == 7.5


def test_header_order_binds_by_name_and_bad_files_load_nothing(spark, tmp_path):
    names = HEADER.split(",")
    reordered = names[:7] + names[9:] + names[7:9]
    values = line().split(",")
    moved = values[:7] + values[9:] + values[7:9]
    lines = lines_df(spark, {
        "yellow_tripdata_2019-01-000.csv.gz": [",".join(reordered), ",".join(moved)],
        "yellow_tripdata_2019-01-001.csv.gz": [HEADER, line(fare="1.2.7")],
        "yellow_tripdata_2019-01-002.csv.gz": [HEADER, line() + ",9"],
    })
    result = loads.load_month(spark, lines, str(tmp_path / "t"), "yellow", "2019-01")
    assert result.failed_files == ["yellow_tripdata_2019-01-001.csv.gz", "yellow_tripdata_2019-01-002.csv.gz"]
    row = spark.read.parquet(str(tmp_path / "t")).first()
    assert (row.PULocationID, row.DOLocationID) == ("10", "20")
    bad = {(r.file_name, r.reason, r.column_name) for r in landing.quarantine_bad_csv_lines(lines).collect()}
    assert bad == {("yellow_tripdata_2019-01-001.csv.gz", "bad_value", "fare_amount"),
                   ("yellow_tripdata_2019-01-002.csv.gz", "field_count", None)}


def test_positional_load_ignores_surplus_fields(spark, tmp_path):
    lines = lines_df(spark, {"yellow_tripdata_2019-01-000.csv.gz": [HEADER + ",airport_fee", line() + ",1.25"]})
    loads.load_month_partitioned(spark, lines, str(tmp_path / "t"), "yellow", "2019-01")
    row = spark.read.parquet(str(tmp_path / "t")).first()
    assert len(row.unique_row_id) == 16 and str(row.pickup_date) == "2019-01-05"


def test_backfill_keeps_first_month_copies_only(spark, tmp_path):
    lines = lines_df(spark, {
        "yellow_tripdata_2019-01-000.csv.gz": [HEADER, line(), line()],
        "yellow_tripdata_2019-02-000.csv.gz": [HEADER, line(), line(pu="11")],
    })
    out = loads.backfill(spark, lines, str(tmp_path / "t"), "yellow", "2019-01", "2019-03")
    files = sorted(r.filename for r in out.table.collect())
    assert files == ["yellow_tripdata_2019-01-000.csv"] * 2 + ["yellow_tripdata_2019-02-000.csv"]
    again = loads.backfill(spark, lines, str(tmp_path / "t"), "yellow", "2019-01", "2019-03")
    assert again.table.count() == 3
    audits = [{r.month: (r.files, r.status, r.rows_before, r.rows_added, r.rows_after) for r in b.audit.collect()} for b in (out, again)]
    assert audits[0] == {"2019-01": (1, "loaded", 0, 2, 2), "2019-02": (1, "loaded", 2, 1, 3), "2019-03": (0, "missing", 3, 0, 3)}
    assert {a[2:] for a in audits[1].values()} == {(3, 0, 3)}


def test_raw_tables_align_by_name_and_skip_converted_months(spark, tmp_path):
    lines = lines_df(spark, {
        "yellow_tripdata_2019-01-000.csv.gz": [HEADER, line()],
        "yellow_tripdata_2019-02-000.csv.gz": [HEADER + ",airport_fee,note", line() + ",1.25,by hand"],
        "yellow_tripdata_2019-03-000.csv.gz": [HEADER, line(fare="x")],
    })
    folder = str(tmp_path / "raw")
    first = loads.convert_months(spark, lines, folder + "/parquet/yellow", "yellow")
    again = loads.convert_months(spark, lines, folder + "/parquet/yellow", "yellow")
    assert (first, again) == (["2019-01", "2019-02"], [])
    out = {r.file_month: (r.rows, r.columns) for r in loads.build_raw_tables(spark, lines, folder, ("yellow",)).collect()}
    assert out == {"2019-01": (1, 20), "2019-02": (1, 20)}
    raw = spark.read.parquet(folder + "/raw/yellow_tripdata")
    fees = {r.file_month: (r.airport_fee, r.note) for r in raw.collect()}
    assert fees == {"2019-01": (None, None), "2019-02": (1.25, "by hand")}


def test_late_row_already_loaded_is_not_added_again(spark, tmp_path):
    late = line(pickup="2019-01-05 10:00:00")
    lines = lines_df(spark, {
        "yellow_tripdata_2019-01-000.csv.gz": [HEADER, late],
        "yellow_tripdata_2019-02-000.csv.gz": [HEADER, late, line(pickup="2019-02-03 08:00:00")],
    })
    target = str(tmp_path / "t")
    loads.load_month_partitioned(spark, lines, target, "yellow", "2019-01")
    second = loads.load_month_partitioned(spark, lines, target, "yellow", "2019-02")
    assert second.audit.rows_added == 1 and second.audit.rows_after == 2


def test_fare_correction_is_new_under_seven_columns_and_known_under_five(spark, tmp_path):
    lines = lines_df(spark, {
        "yellow_tripdata_2019-01-000.csv.gz": [HEADER, line(fare="7.50")],
        "yellow_tripdata_2019-02-000.csv.gz": [HEADER, line(fare="8.25")],
    })
    local, wide = str(tmp_path / "local"), str(tmp_path / "wide")
    for month in ("2019-01", "2019-02"):
        loads.load_month(spark, lines, local, "yellow", month)
        loads.load_month_partitioned(spark, lines, wide, "yellow", month)
    assert spark.read.parquet(local).count() == 2
    assert spark.read.parquet(wide).count() == 1


def test_landing_folder_loads_once_whatever_the_header_order(spark, tmp_path):
    green = HEADER.replace("tpep", "lpep").replace(",congestion", ",ehail_fee,trip_type,congestion")
    values = line().rsplit(",", 1)[0] + ",,1,2.50"
    names, fields = green.split(","), values.split(",")
    (tmp_path / "in").mkdir()
    for name, text in {
        "green_tripdata_2019-01-000.csv.gz": [green, values, values],
        "green_tripdata_2019-02-000.csv.gz": [",".join(names[::-1]) + ",note", ",".join(fields[::-1]) + ",again", ""],
        "green_tripdata_2019-02-001.csv.gz": [",".join(names[::-1]), ",".join(fields[::-1]).replace("7.50", "9.50")],
        "green_tripdata_2019-03-000.csv.gz": [green, values.replace("7.50", "N/A")],
        "yellow_tripdata_2019-01-000.csv.gz": [HEADER, line()],
    }.items():
        with gzip.open(tmp_path / "in" / name, "wt") as f:
            f.write("".join(x + "\n" for x in text))
    for _ in range(2):
        table = loads.load_landing_folder(spark, str(tmp_path / "in"), str(tmp_path / "t"))
        got = sorted((r.filename, r.PULocationID, r.fare_amount) for r in table.collect())
        assert got == [("green_tripdata_2019-01-000.csv", "10", 7.5)] * 2 + [("green_tripdata_2019-02-001.csv", "10", 9.5)]


def test_extra_column_that_changes_type_between_runs(spark, tmp_path):
    first = {"yellow_tripdata_2019-01-000.csv.gz": [HEADER + ",airport_fee", line() + ",1.25"]}
    later = first | {"yellow_tripdata_2019-02-000.csv.gz": [HEADER + ",airport_fee", line() + ",waived"]}
    for files in (first, later):
        loads.build_raw_tables(spark, lines_df(spark, files), str(tmp_path), ("yellow",)).collect()
    raw = spark.read.parquet(f"{tmp_path}/raw/yellow_tripdata")
    assert {(r.file_month, r.airport_fee) for r in raw.collect()} == {("2019-01", "1.25"), ("2019-02", "waived")}


def test_months_without_files_are_reported_before_the_write(spark, tmp_path, monkeypatch, caplog):
    lines = lines_df(spark, {"yellow_tripdata_2019-01-000.csv.gz": [HEADER, line()]})

    def written(*args):
        assert "2019-02: no files have landed" in caplog.text
        raise KeyboardInterrupt

    monkeypatch.setattr(loads, "write_by_day", written)
    with pytest.raises(KeyboardInterrupt):
        loads.backfill(spark, lines, str(tmp_path / "t"), "yellow", "2019-01", "2019-02")
