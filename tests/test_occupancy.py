"""Trips under way at once, against counting every moment."""

import datetime as dt
import random

import pytest

from oracle import compare, duck
from tollgate.plans import occupancy

SCHEMA = ("service_type string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "pickup_location_id int, dropoff_location_id int, fare_amount double")


def test_peaks_equal_counting_every_second(spark):
    rng, start = random.Random(2), dt.datetime(2019, 1, 1, 22)
    rows = []
    for k in range(300):
        pickup = start + dt.timedelta(seconds=60 * rng.randrange(4000))
        length = rng.choice([-60, 0, 60, 600, 600, 4000, 200_000])
        rows += [("green" if k % 3 else "yellow", None if k % 5 == 0 else 1, pickup, pickup + dt.timedelta(seconds=length), k % 4, 7, fare)
                 for fare in [7.0, 9.0][:rng.choice([1, 1, 2])]]
    want = set()
    once = {r[:6] for r in rows if r[3] > r[2]}
    for service, day in {(r[0], r[2].date()) for r in once}:
        own = [r for r in once if r[0] == service]
        midnight = dt.datetime.combine(day, dt.time())
        levels = [(-sum(r[2] <= at < r[3] for r in own), at) for at in (midnight + dt.timedelta(minutes=m) for m in range(1440))]
        below, at = min(levels)
        want.add((service, day, sum(r[2].date() == day for r in own), -below, at))
    got = occupancy.peak_trips_in_progress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, sf001, folder):
    data = sf001.replace("sf0.01", folder)
    compare(occupancy.peak_trips_in_progress_job(spark, data), duck(data), occupancy.PEAK_TRIPS_IN_PROGRESS_SQL)
