"""Session-level settings the library relies on."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also used for job output.

    Uses `spark.checkpoint.dir` (or the SparkContext's checkpoint folder).
    Where neither is set, a local session gets one below its warehouse folder.
    On a cluster that folder may be one machine's own, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ship_by_value(module_name: str) -> None:
    """Sends a module's functions to executors by value.

    Python UDFs defined in this package then run on executors where the
    package is not installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
