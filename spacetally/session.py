"""Session-level helpers: where jobs may write, and a session builder for local runs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh folder of its own
    (one machine, so its local disk is the shared disk); a cluster session
    without it is an error rather than a silent machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        made = tempfile.mkdtemp(prefix="spacetally-")
        spark.sparkContext.setCheckpointDir(made)
        return made
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop filesystem."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all. The file must not exist yet."""
    fs, hpath = _fs(spark, path)
    _, made = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(made)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(hpath) or not fs.rename(made, hpath):
        raise FileExistsError(f"{path} was written by another job")


def move_matching(spark: SparkSession, pattern: str, folder: str, name: Callable[[str], str]) -> None:
    """Move the files that match a glob pattern to a new folder; ``name`` makes a file's new name from its old path."""
    fs, wanted = _fs(spark, pattern)
    _, target = _fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # looked up once, as each look-up asks the JVM several times
    fs.mkdirs(target)
    for status in fs.globStatus(wanted):
        old = status.getPath()
        if not fs.rename(old, path(target, name(old.toString()))):
            raise OSError(f"could not move {old.toString()} to {folder}")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/spacetally/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "spacetally", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the reports expect: adaptive execution on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def stored(spark: SparkSession, df):
    """Write ``df`` once as Parquet to a fresh folder under the shared one and return it read back, for a table that
    several steps read: each takes only the columns it needs."""
    path = run_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dealt(df, *keys: str):
    """Rows dealt out by ``keys`` to as many partitions as the session shuffles to, without joining small ones.

    Partitions are joined by their compressed size. Rows that repeat much, such as a long stay's days, are many times
    larger once a task sorts them."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def staged(spark: SparkSession, df):
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage, for an
    input that many sections read. Survives executor loss (never a local checkpoint)."""
    shared_dir(spark)
    return df.checkpoint(eager=True)
