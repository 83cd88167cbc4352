from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.helpers import CLUSTER_LIKE_CONF, session_settings
from tidetable.scratch import cleanup_scratch
from tidetable.session import build_session

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=6,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Thousands of tiny queries run faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    cleanup_scratch(session)


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(tiny_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(output_dir)
    return output_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample dataset, then the edge-case dataset with cluster-like Spark settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
