import os
import tempfile

import pytest

from threadlens.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) of the test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[*]", app_name="threadlens-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def taxonomy_df(spark):
    # A small made-up taxonomy in the shape of the issue_keywords table.
    rows = [
        ("Engine", 1, "misfire", 1), ("Engine", 1, "rpm", 2), ("Engine", 1, "oil leak", 3),
        ("Charging", 2, "battery", 1), ("Charging", 2, "ev", 2),
        ("Climate", 3, "a/c", 1), ("Climate", 3, "fan", 2),
        ("Wheels, Tires, Alignment", 4, "rim", 1), ("Wheels, Tires, Alignment", 4, "20″ wheels", 2),
        ("Leaks", 5, "leak", 1), ("Leaks", 5, "oil leak", 2),
        ("Dealer", 6, "update", 1), ("Infotainment", 7, "update", 1), ("Infotainment", 7, "app", 2),
    ]
    return spark.createDataFrame(rows, "category string, category_rank int, keyword string, keyword_rank int")


@pytest.fixture(scope="session")
def models_df(spark):
    rows = [("R3", 1), ("R5", 2), ("V5", 3), ("RV5", 4), ("Nova", 5), ("Nova GT", 6), ("e-Volt", 7)]
    return spark.createDataFrame(rows, "model string, priority int")
