import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from cofollow.operators import overlap
from cofollow.queries.archive import RUN_DATE_VARIABLE
from cofollow.session import build_session
from cofollow.sources.graph import GraphStore
from cofollow.storage.quarantine import Quarantine
from tests.archives import RUN, make_edge_case_tables, write_archive

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    session = build_session(
        "cofollow-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def run_date():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DATE_VARIABLE, RUN.run_date.isoformat())
        yield


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_archive(data_folder):
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_archive(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def graph(spark, tmp_path):
    return GraphStore(spark, str(tmp_path / "graph"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the overlap operator's limits so a few follows make a user high-degree, and a few more a supernode."""
    monkeypatch.setattr(overlap, "TILE", 3)
    monkeypatch.setattr(overlap, "FOLD_FROM_PATHS", 25)
    monkeypatch.setattr(overlap, "MAX_GIANTS", 5)


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session options for the duration of one test."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so that joins shuffle, as they would on large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
