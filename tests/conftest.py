from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from barloom.session import build_session
from barloom.sources.schemas import FEED_SCHEMAS
from tests.awkward import generate_edge_case_feeds
from tests.support import sample_dir

# Code generation for hundreds of distinct query plans needs a large code cache and metaspace.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g"
)
# The skew tests read task metrics from the event log. Exclude these unused events to keep it small.
PLAN_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}"
    for name in ("ExecutionStart", "AdaptiveExecutionUpdate")
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _to_arrow_table(feed: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DataType.fromDDL(FEED_SCHEMAS[feed]))
    )


def _write_feeds(data_dir: Path, feeds: dict[str, list[dict]]) -> str:
    for feed in FEED_SCHEMAS:
        pq.write_table(
            _to_arrow_table(feed, feeds.get(feed, [])), data_dir / f"{feed}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def land(spark, tmp_path_factory):
    """Return a function that writes feeds to a new directory. Omitted feeds are empty and missing fields are null."""
    return lambda **feeds: _write_feeds(tmp_path_factory.mktemp("feeds"), feeds)


@pytest.fixture(scope="session")
def feed_frame(spark):
    """Return a function that builds a DataFrame with a feed's schema from dictionaries."""
    return lambda feed, rows: spark.createDataFrame(
        _to_arrow_table(feed, rows), FEED_SCHEMAS[feed]
    )


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(land):
    return land(**generate_edge_case_feeds(seed=1))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
