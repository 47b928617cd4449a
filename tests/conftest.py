from __future__ import annotations

import os

import pytest

from fraudmart.session import build_session
from fraudmart.storage.warehouse import Draft
from tests.support.awkward import EdgeCaseDataGenerator
from tests.support.tables import LARGE_DATA_CONF, write_dataset

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # This zone has a DST gap from 02:00 to 03:00 on 2024-03-31, which must not affect results.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the directory of a small edge-case dataset with nulls, ties, duplicates and conflicts."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), EdgeCaseDataGenerator(seed=2).tables()
    )


@pytest.fixture
def configure(spark):
    """Override the Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def inspected_files(spark, monkeypatch):
    """Record the input files of every ``count`` and ``collect`` call, including duplicates."""
    input_files = []
    dataframe_cls = type(spark.range(0))

    def record_input_files(action):
        return lambda df: input_files.extend(df.inputFiles()) or action(df)

    for name in ("count", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, record_input_files(getattr(dataframe_cls, name))
        )
    return input_files


@pytest.fixture
def append_plans(monkeypatch, configure, plan_of):
    """Record the physical plan of the latest append to each table, keyed by table name."""
    configure({"spark.sql.maxMetadataStringLength": 2000})
    plans, original_append = {}, Draft.append

    def record_append(draft, table, df, *quarantine):
        plans[table.name] = plan_of(df, "simple")
        return original_append(draft, table, df, *quarantine)

    monkeypatch.setattr(Draft, "append", record_append)
    return plans
