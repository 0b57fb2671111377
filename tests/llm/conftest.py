import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


@pytest.fixture()
def folder(spark):
    """A new folder name under the shared storage of the session."""
    from tollgate.session import run_folder

    return run_folder(spark, "test")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The folder of small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
