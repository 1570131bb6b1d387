import os
from pathlib import Path

import pytest

from braidlog import Log, build_session, settings
from tests.support import odd_fleet

# These thresholds force even small inputs through the large-scale code paths.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    settings.MAX_UNSLICED_ROWS: "0",
    settings.MAX_REWRITE_BYTES: "0",
}


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the session time zone, so use one with an unusual UTC offset.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config values for the duration of the test."""
    changed_keys = []

    def set_conf(conf):
        for key, value in conf.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def at_scale(configure):
    configure(LARGE_SCALE_CONFIG)


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request, configure):
    configure(LARGE_SCALE_CONFIG if request.param == "at_scale" else {})


@pytest.fixture(scope="session")
def data_root():
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(root)


@pytest.fixture(scope="session")
def fleet_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_fleet.write(tmp_path_factory.mktemp("odd_fleet"), seed=1)


@pytest.fixture
def log(spark, tmp_path):
    """Create a log with a two-shard stream named ``numbers``."""
    log = Log(spark, tmp_path / "log")
    log.create_streams(["numbers"], shards=2)
    return log
