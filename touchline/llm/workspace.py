"""What the operators share: tables in the cluster's shared folder, Arrow batches, joins on hot keys."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import touchline
from touchline.plans.storage import new_run_dir

_ships_to: list = []


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once for each Spark context, as `--py-files` would."""
    if spark.sparkContext not in _ships_to:
        root = Path(touchline.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='touchline-')}/touchline", "zip", root.parent, root.name)
        spark.sparkContext.addPyFile(archive)
        _ships_to[:] = [spark.sparkContext]


def map_batches(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """`df.mapInArrow` for functions that use this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """`df`, written once as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs only the stage that runs at the time.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rekeyed(df: DataFrame, *keys: str) -> DataFrame:
    """`df` with its long keys computed anew.

    An aggregate is already dealt out by its keys, and a join on them reuses that. Spark can then not
    split a hot key of the join's other side; with keys computed anew it deals out both sides itself.
    """
    return df.withColumns({k: F.col(k).bitwiseXOR(F.lit(0).cast("long")) for k in keys})
