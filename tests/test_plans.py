"""Physical plan properties: no Python UDFs, one shuffle for the fact table, broadcast lookups, pruned scans."""

import pytest

from tollgate.operators.dedup import dedup_min
from tollgate.plans import marts, raw_checks, reports
from tollgate.sources import landed_csv as lc
from tollgate.sources.tables import csv_lines


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_fact_table_is_one_shuffle(spark, sf001, capsys):
    fact = marts.fact_from_dir(spark, sf001)
    plan = plan_of(fact, capsys)
    assert plan.count("Exchange (") == 1
    # Only the minimum of a text needs sorted rows.
    assert "SortAggregate" not in plan_of(fact.drop("store_and_fwd_flag"), capsys)
    assert "PushedFilters: [IsNotNull(VendorID)]" in plan
    assert "source_file" not in plan and "congestion_surcharge" not in plan


def test_zone_labels_broadcast_the_lookup(spark, sf001, capsys):
    plan = plan_of(reports.trips_with_zones_job(spark, sf001), capsys)
    assert plan.count("+- BroadcastHashJoin Inner BuildRight (") == 2
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [reports.daily_pickup_stats_job, reports.borough_flows_job,
                                 reports.rolling_7day_trips_per_zone_job, reports.top_routes_per_month_job])
def test_reports_stay_in_the_jvm(spark, sf001, capsys, job):
    plan = plan_of(job(spark, sf001), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_merge_reads_only_the_batch_days(spark, sf001, tmp_path, capsys):
    from tollgate.operators.joins import new_rows
    from tollgate.operators.sinks import partition_filter
    from tollgate.plans import loads

    target = str(tmp_path / "t")
    loads.load_month(spark, csv_lines(spark, sf001), target, "yellow", "2019-03")
    batch = spark.read.parquet(target + "_staging").select("unique_row_id", "pickup_date")
    stored = spark.read.parquet(target)
    plan = plan_of(new_rows(batch, stored.where(partition_filter(batch, "pickup_date")), "unique_row_id",
                            ("pickup_date",)), capsys)
    assert "PartitionFilters: [pickup_date" in plan


@pytest.mark.parametrize("job", [reports.vendor_monthly_share_job, reports.monthly_revenue_per_location_job,
                                 reports.monthly_revenue_restatements_job, raw_checks.late_rows_report_job,
                                 lambda spark, data: raw_checks.duplicate_rows_report(spark, data).select("source_file", "resent_rows")])
def test_reports_aggregate_without_sorting(spark, sf001, capsys, job):
    assert "SortAggregate" not in plan_of(job(spark, sf001), capsys)


def test_csv_lines_are_filtered_in_the_scan_and_not_shuffled(spark, sf001, capsys):
    lines = lc.files_of(csv_lines(spark, sf001), "yellow", "2019-03")
    plan = plan_of(lc.parse_by_name(lines, "yellow"), capsys)
    assert "StringStartsWith(file_name,yellow_tripdata_2019-03)" in plan
    assert "hashpartitioning(file_name" not in plan


def test_whole_text_survives_deduplication(spark):
    rows = [(1, t) for t in ("Unknown", "Unknowz")] + [(2, "Unknown text")]
    got = dedup_min(spark.createDataFrame(rows, "k int, flag string"), ["k"], ["flag"]).collect()
    assert sorted(map(tuple, got)) == [(1, "Unknown"), (2, "Unknown text")]
