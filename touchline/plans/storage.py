"""Table storage: shared work folders and tables replaced only on success.

Tables live in versioned folders under a table root. A new version is
written completely (Spark's commit leaves `_SUCCESS`) and only then is it
committed, by adding a new marker file that names it under `_commits` (written
under a temporary name and renamed into place). The marker with the greatest
name is current. Nothing is overwritten or deleted, so a failed write leaves
the previous version current and readable.

Work folders sit under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), never under a machine-local temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.session import shared_root

def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/touchline/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _stamp() -> str:
    """A name that sorts after every earlier stamp of this clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, folder: str, text: str) -> None:
    """Records a commit: a new, uniquely named marker file under `folder`/_commits.

    The marker is written under a temporary name and renamed into place, so
    readers see it whole or not at all. Nothing is overwritten or deleted; the
    marker with the greatest name is the current one.
    """
    jvm = _jvm(spark)
    base = f"{folder.rstrip('/')}/_commits"
    fs, _ = _fs(spark, base)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{base}/.pending-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{base}/{_stamp()}")):
        raise OSError(f"could not commit under {base}")


def latest_commit(spark: SparkSession, folder: str) -> str | None:
    """The text of the greatest commit marker under `folder`, or None."""
    base = f"{folder.rstrip('/')}/_commits"
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
    names = [n for n in names if not n.startswith(".")]
    if not names:
        return None
    stream = fs.open(_jvm(spark).org.apache.hadoop.fs.Path(f"{base}/{names[-1]}"))
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_version_name() -> str:
    return f"v{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Writes `df` as a new version of the table that is not current yet; returns the version's name for `commit`."""
    version = new_version_name()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir.rstrip('/')}/{version}")
    return version


def replace_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Writes `df` as a new version of the table and then makes it current.

    Returns the version folder. The previous version stays intact until the
    new one is complete, so a failed run never leaves a half-written table.
    """
    version = write_version(df, table_dir, partition_by)
    commit(df.sparkSession, table_dir, version)
    return f"{table_dir.rstrip('/')}/{version}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    name = latest_commit(spark, table_dir)
    return None if not name else f"{table_dir.rstrip('/')}/{name.strip()}"


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reads the current version of a table written by `replace_table`."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no current version of table {table_dir}")
    return spark.read.parquet(path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, p = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())
