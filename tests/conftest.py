from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from barsmith.session import build_session
from barsmith.storage.store import Store
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Far from both New York and UTC, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with pytest.MonkeyPatch.context() as patch:
        # Test jobs are too short to benefit from the JVM's optimizing (C2) JIT compiler.
        patch.setenv(
            "SPARK_SUBMIT_OPTS",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        patch.setenv("_JAVA_OPTIONS", "-Xmx3g")
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark: SparkSession) -> Store:
    return Store.scratch(spark)
