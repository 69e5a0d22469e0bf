"""Fixtures shared by all tests."""

import pytest

from barlake import Lake
from barlake.session import build_session
from tests.scramble import scramble
from tests.support import data_folder

# The suite runs thousands of tiny jobs, which generate a lot of code but little GC pressure.
SHORT_JOB_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose any dependence on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{SHORT_JOB_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session", params=["sf0.01", "scrambled"])
def folder(request, tmp_path_factory):
    """Return a directory of raw tables: a standard dataset, or a copy made as dirty as the key constraints allow."""
    if request.param == "scrambled":
        return scramble(data_folder("sf0.001"), tmp_path_factory.mktemp("scrambled"))
    return data_folder(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
