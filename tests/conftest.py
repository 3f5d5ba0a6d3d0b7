import os
import threading

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import messy_data
from tests.support import write_tables
from tracklake.operators.skew import MAX_GROUP_ROWS_SETTING
from tracklake.plans.imports import ONE_TASK_BYTES_SETTING
from tracklake.session import RECOMMENDED_SETTINGS

EXECUTOR_KILL_INTERVAL_SECONDS = 1.5


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST. Results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.sql.ui.explainMode", "simple")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy():
    return messy_data.generate_tables()


@pytest.fixture(scope="session")
def messy_dir(spark, messy, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Force large-scale query plans: disable automatic broadcast joins and treat groups as skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            MAX_GROUP_ROWS_SETTING: "1",
            ONE_TASK_BYTES_SETTING: "0",
        }
    )


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(EXECUTOR_KILL_INTERVAL_SECONDS):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def written_plans(spark, configure, monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during the test."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []

    def capture_plans(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(DataFrameWriter, "insertInto", lambda writer: writer._df)
    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    return plans
