import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from tradeflow.session import create_session
    extra = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    s = create_session("local[*]", "tradeflow-tests", extra)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def data_root_dir() -> Path:
    return data_root()
