"""Reports on trips that count once, against SQL and small cases."""

import datetime as dt
import random

import pytest

from oracle import compare, duck
from tollgate.plans import history, private_counts, shared_rides

CASES = [
    (history.trip_version_history_job, history.TRIP_VERSION_HISTORY_SQL),
    (shared_rides.shared_ride_savings_job, shared_rides.SHARED_RIDE_SAVINGS_SQL),
    (private_counts.publish_private_trip_counts_job, private_counts.PUBLISH_PRIVATE_TRIP_COUNTS_SQL),
]
SCHEMA = ("service_type string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "pickup_location_id int, dropoff_location_id int")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_query_matches_sql(spark, sf001, job, sql, folder):
    data = sf001.replace("sf0.01", folder)
    compare(job(spark, data), duck(data), sql)


def most_pairs(starts, minutes):
    """The most pairs by trying, for each trip in turn, to leave it alone or to pair it with any later one."""
    best = {0: 0}  # bits of the trips taken so far: pairs
    for i in range(len(starts)):
        for taken, pairs in list(best.items()):
            for j in range(i + 1, len(starts)):
                if not taken & (1 << i | 1 << j) and abs(starts[i] - starts[j]) <= minutes * 60:
                    now = taken | 1 << i | 1 << j
                    best[now] = max(best.get(now, 0), pairs + 1)
    return max(best.values())


def test_shared_rides_equal_trying_all_pairs(spark):
    rng, midnight = random.Random(6), dt.datetime(2019, 1, 31)
    rows, want = [], {}
    for route in range(40):
        starts = [rng.randrange(-1500, 1500, 60) for _ in range(rng.randrange(1, 9))] + [88_000] * (route % 3)
        want[route] = (len(starts), most_pairs(starts, 5))
        rows += [("green", k, midnight + dt.timedelta(seconds=s), midnight, route, 7) for k, s in enumerate(starts)]
    got = shared_rides.shared_ride_savings(spark.createDataFrame([*rows, ("green", 1, midnight, midnight, 264, 7)], SCHEMA)).collect()
    assert {r.pickup_location_id: (r.trips, r.rides_saved) for r in got} == want
