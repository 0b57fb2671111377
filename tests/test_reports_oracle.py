"""Each report against DuckDB SQL over the same tables."""

import pytest

from oracle import compare, duck
from tollgate.plans import landing, loads, marts, raw_checks, reports
from tollgate.streaming import incremental

CASES = [
    ("fact_trips", marts.fact_trips_job, marts.FACT_TRIPS_SQL),
    ("daily_dropoff_stats", reports.daily_dropoff_stats_job, reports.DAILY_DROPOFF_STATS_SQL),
    ("trips_with_zones", reports.trips_with_zones_job, reports.TRIPS_WITH_ZONES_SQL),
    ("daily_pickup_stats", reports.daily_pickup_stats_job, reports.DAILY_PICKUP_STATS_SQL),
    ("hourly_demand_profile", reports.hourly_demand_profile_job, reports.HOURLY_DEMAND_PROFILE_SQL),
    ("zone_pair_flows", reports.zone_pair_flows_job, reports.ZONE_PAIR_FLOWS_SQL),
    ("top_routes_per_month", reports.top_routes_per_month_job, reports.TOP_ROUTES_PER_MONTH_SQL),
    ("borough_flows", reports.borough_flows_job, reports.BOROUGH_FLOWS_SQL),
    ("payment_mix_by_month", reports.payment_mix_by_month_job, reports.PAYMENT_MIX_BY_MONTH_SQL),
    ("tip_rate_by_zone", reports.tip_rate_by_zone_job, reports.TIP_RATE_BY_ZONE_SQL),
    ("trip_duration_stats", reports.trip_duration_stats_job, reports.TRIP_DURATION_STATS_SQL),
    ("average_speed_by_hour", reports.average_speed_by_hour_job, reports.AVERAGE_SPEED_BY_HOUR_SQL),
    ("vendor_monthly_share", reports.vendor_monthly_share_job, reports.VENDOR_MONTHLY_SHARE_SQL),
    ("monthly_revenue_per_location", reports.monthly_revenue_per_location_job,
     reports.MONTHLY_REVENUE_PER_LOCATION_SQL),
    ("busiest_day_per_month", reports.busiest_day_per_month_job, reports.BUSIEST_DAY_PER_MONTH_SQL),
    ("cumulative_trips_by_day", reports.cumulative_trips_by_day_job, reports.CUMULATIVE_TRIPS_BY_DAY_SQL),
    ("rolling_7day_trips_per_zone", reports.rolling_7day_trips_per_zone_job,
     reports.ROLLING_7DAY_TRIPS_PER_ZONE_SQL),
    ("zone_rank_by_revenue", reports.zone_rank_by_revenue_job, reports.ZONE_RANK_BY_REVENUE_SQL),
    ("month_over_month_growth", reports.month_over_month_growth_job, reports.MONTH_OVER_MONTH_GROWTH_SQL),
    ("peak_hour_per_zone", reports.peak_hour_per_zone_job, reports.PEAK_HOUR_PER_ZONE_SQL),
    ("zone_revenue_share_within_borough", reports.zone_revenue_share_within_borough_job,
     reports.ZONE_REVENUE_SHARE_WITHIN_BOROUGH_SQL),
    ("service_share_by_borough", reports.service_share_by_borough_job, reports.SERVICE_SHARE_BY_BOROUGH_SQL),
    ("unknown_zone_trips", reports.unknown_zone_trips_job, reports.UNKNOWN_ZONE_TRIPS_SQL),
    ("monthly_revenue_restatements", reports.monthly_revenue_restatements_job, reports.MONTHLY_REVENUE_RESTATEMENTS_SQL),
    ("daily_zone_anomalies", reports.daily_zone_anomalies_job, reports.DAILY_ZONE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, job, sql, folder):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(job(spark, data), duck(data), sql, ordered=(name == "daily_dropoff_stats"))


RAW_CASES = [
    ("late_rows_report", raw_checks.late_rows_report_job, raw_checks.LATE_ROWS_REPORT_SQL),
    ("duplicate_rows_report", raw_checks.duplicate_rows_report_job, raw_checks.DUPLICATE_ROWS_REPORT_SQL),
    ("fare_corrections", raw_checks.fare_corrections_job, raw_checks.FARE_CORRECTIONS_SQL),
    ("refunds_report", raw_checks.refunds_report_job, raw_checks.REFUNDS_REPORT_SQL),
    ("fare_component_check", raw_checks.fare_component_check_job, raw_checks.FARE_COMPONENT_CHECK_SQL),
    ("implausible_trips_quarantine", raw_checks.implausible_trips_quarantine_job,
     raw_checks.IMPLAUSIBLE_TRIPS_QUARANTINE_SQL),
    ("heavy_hitter_routes", raw_checks.heavy_hitter_routes_job, raw_checks.HEAVY_HITTER_ROUTES_SQL),
    ("congestion_surcharge_by_month", raw_checks.congestion_surcharge_by_month_job,
     raw_checks.CONGESTION_SURCHARGE_BY_MONTH_SQL),
    ("raw_domain_checks", raw_checks.raw_domain_checks_job, raw_checks.RAW_DOMAIN_CHECKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", RAW_CASES, ids=[c[0] for c in RAW_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_check_matches_sql(spark, name, job, sql, folder):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(job(spark, data), duck(data), sql)


LANDING_CASES = [
    ("validate_csv_files", landing.validate_csv_files_job, landing.VALIDATE_CSV_FILES_SQL),
    ("quarantine_bad_csv_lines", landing.quarantine_bad_csv_lines_job, landing.QUARANTINE_BAD_CSV_LINES_SQL),
    ("schema_drift_report", landing.schema_drift_report_job, landing.SCHEMA_DRIFT_REPORT_SQL),
    ("missing_months_check", landing.missing_months_check_job, landing.MISSING_MONTHS_CHECK_SQL),
    ("file_arrival_lag", landing.file_arrival_lag_job, landing.FILE_ARRIVAL_LAG_SQL),
]


@pytest.mark.parametrize("name,job,sql", LANDING_CASES, ids=[c[0] for c in LANDING_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_check_matches_sql(spark, name, job, sql, folder):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(job(spark, data), duck(data), sql)


LOAD_CASES = [
    ("load_month", loads.load_month_job, loads.LOAD_MONTH_SQL),
    ("load_month_partitioned", loads.load_month_partitioned_job, loads.LOAD_MONTH_PARTITIONED_SQL),
    ("backfill_months", loads.backfill_months_job, loads.BACKFILL_MONTHS_SQL),
    ("backfill_audit", loads.backfill_audit_job, loads.BACKFILL_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", LOAD_CASES, ids=[c[0] for c in LOAD_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_sql(spark, name, job, sql, folder):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = job(spark, data)
    compare(df.select(*[c for c in df.columns]), duck(data), sql)


CATCH_UP_CASES = [
    ("catch_up_landed_files", incremental.catch_up_landed_files_job, loads.CATCH_UP_LANDED_FILES_SQL),
    ("load_reconciliation", incremental.load_reconciliation_job, loads.LOAD_RECONCILIATION_SQL),
    ("fact_trips_incremental", incremental.fact_trips_incremental_job, marts.FACT_TRIPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CATCH_UP_CASES, ids=[c[0] for c in CATCH_UP_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_matches_sql(spark, name, job, sql, folder):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(job(spark, data), duck(data), sql)
