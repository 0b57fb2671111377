"""Storage of a session without any settings of its own."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path[:0] = sys.argv[1:3]
from test_loads import HEADER, line, lines_df
from tollgate.plans import loads
from tollgate.session import local_session, run_folder, storage_root
spark = local_session(cores=2, shuffle_partitions=2)
lines = lines_df(spark, {"yellow_tripdata_2019-01-000.csv.gz": [HEADER, line()]})
target = run_folder(spark, "load") + "/t"
loads.load_month(spark, lines, target, "yellow", "2019-01")
print("rows", spark.read.parquet(target).count(), storage_root(spark) == storage_root(spark))
"""


def test_a_local_session_without_settings_can_load(tmp_path):
    root = Path(__file__).resolve().parents[1]
    settings = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))} | {"SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(root), str(root / "tests")], env=settings, capture_output=True, text=True, timeout=300)
    assert "rows 1 True" in done.stdout, done.stderr[-2000:]
