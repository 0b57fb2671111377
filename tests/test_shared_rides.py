"""Rides saved by sharing, on small hand-built trips."""

import datetime as dt

from tollgate.plans.shared_rides import shared_ride_savings

SCHEMA = ("service_type string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "pickup_location_id int, dropoff_location_id int, fare_amount double")


def test_repeats_count_once_and_are_not_looked_for_before_trips_are_dealt_out(spark, capsys):
    midnight = dt.datetime(2020, 1, 2)

    def trip(minute, route=(1, 2), service="yellow", vendor=1, fare=5.0):
        at = None if minute is None else midnight + dt.timedelta(minutes=minute)
        return service, vendor, at, midnight + dt.timedelta(hours=9), *route, fare

    rows = [trip(-2), trip(-2, fare=6.0), trip(3), trip(3, vendor=None), trip(3, vendor=None), trip(20), trip(25, service="green"), trip(31),
            trip(0, (1, 3)), trip(0, (1, 3), fare=7.0), trip(None, (1, 4)), trip(None, (1, 4), "green"), trip(0, (264, 2)), trip(0, (None, 2))]
    got = shared_ride_savings(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.collect()} == {(1, 2, 6, 2), (1, 3, 1, 0), (1, 4, 2, 1)}
    got.explain()
    # Below the last exchange of a plan is what each task does to its own part of the input.
    assert "Aggregate" not in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
