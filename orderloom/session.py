"""SparkSession setup for the command line. The library itself works with any session."""

import sys

from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def cluster_session() -> SparkSession:
    """Get or create a session configured by ``spark-submit`` and the cluster defaults."""
    return _builder().getOrCreate()


def local_session(cores: int, memory: str = "4g") -> SparkSession:
    """Get or create a local-mode session tuned for the given number of cores."""
    java_options = "-XX:+UseParallelGC -XX:InitialRAMPercentage=10"
    if sys.platform == "linux":
        # Gradient boosting scans millions of small cached objects, which is faster with huge pages.
        java_options += " -XX:+UseTransparentHugePages"
    settings = {
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": java_options,
        "spark.sql.shuffle.partitions": cores,
        # Local files are cheap to open, so inputs of a few megabytes are worth splitting.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        # Spark renders a plan description on every re-plan, even when the UI is disabled.
        "spark.sql.ui.explainMode": "simple",
        # Per-session class loaders would make consoles and streams recompile all generated code.
        "spark.sql.artifact.isolation.enabled": False,
    }
    return _builder().master(f"local[{cores}]").config(map=settings).getOrCreate()


def _builder() -> SparkSession.Builder:
    settings = {
        # Processed request ids never expire, which is too much state for the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        # A refresh generates more classes than the default cache of 100 can hold.
        "spark.sql.codegen.cache.maxEntries": 2000,
        # Recording the Python call site of each expression doubles the cost of building a plan.
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    return SparkSession.builder.appName("orderloom").config(map=settings)
