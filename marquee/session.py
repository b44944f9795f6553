"""Session helpers: the shared folder for checkpoints and streaming state."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, streaming progress and written tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder; a cluster without it is a setup error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="marquee-state-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove the shuffle files of each action as soon as it ends. For jobs in
    steps that each end in a checkpoint, so that no later one needs these files."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder name under :func:`shared_dir` for one job run."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(sc._jsc.hadoopConfiguration()).exists(target)


def input_fingerprint(spark: SparkSession, base: str, tables: tuple[str, ...] = ()) -> str:
    """Digest of the files under ``base`` (path, size, modification time),
    so outputs saved for one state of the inputs are never reused for
    another. With ``tables``, only files of these tables count."""
    import hashlib

    sc = spark.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    entries = []
    files = fs.listFiles(root, True)
    while files.hasNext():
        st = files.next()
        if tables and not any(f"/{name}.parquet" in st.getPath().toString() for name in tables):
            continue
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    digest = hashlib.sha1(base.rstrip("/").encode())
    for e in sorted(entries):
        digest.update(e.encode())
    return digest.hexdigest()[:16]


def job_dir(spark: SparkSession, base: str, job: str, tables: tuple[str, ...] = ()) -> str:
    """Stable folder under :func:`shared_dir` for one job's outputs on one
    state of one input folder (models, delivered files, tables, reports), or of
    those ``tables`` in it that the outputs depend on."""
    return f"{shared_dir(spark)}/marquee-out/{input_fingerprint(spark, base, tables)}/{job}"


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Session settings sized to the data: shuffle partitions so that each
    holds about ``partition_bytes`` (at least two per core), scan splits of
    the same size, and adaptive execution to coalesce small partitions and
    split skewed joins at run time."""
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
