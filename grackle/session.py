"""Session helpers: where durable intermediate data goes.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and store
their state under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage (HDFS, S3, ...) so that a lost executor
never loses state.  Only on a local master, with the setting absent, is a
private folder created.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering it with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="grackle-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    # The SparkContext adds a random sub-folder; keep job folders beside it.
    parent = root.rsplit("/", 1)[0] if "/" in root else root
    return f"{parent}/grackle-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame with a short plan.

    ``checkpoint`` writes to the shared checkpoint folder, so the data
    survives the loss of the executor that computed it.  The output
    partitioning is not kept; data that later joins must find co-located
    is stored as a bucketed table instead.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before a CPU-heavy Python stage.

    When the input already has at least as many partitions as the cluster
    has cores (the normal case for large inputs) nothing changes; a small
    input read as one or two splits is redistributed round-robin so that
    every core takes part.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


#: Rows of an Arrow batch, and Spark's own number, which thousands of whole texts or pages turn into a lot of memory.
BATCH_ROWS = 1000
SPARK_BATCH_ROWS = "10000"


def small_batches(spark: SparkSession) -> None:
    """From now on, hand rows to Python in small Arrow batches, unless the session has a batch size of its own.

    A batch stands in memory on both sides, so this bounds what a task
    needs.  Spark reads the setting when a query runs, so it stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, SPARK_BATCH_ROWS) == SPARK_BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's FileSystem API."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def append_marker(spark: SparkSession, folder: str, kind: str, text: str) -> None:
    """Record ``text`` as the newest marker of ``kind`` in ``folder``.

    Markers are never replaced or deleted: each one is a new small file,
    written under a temporary name and renamed to a fresh, time-ordered name
    (a rename to a new name is atomic on HDFS and object-store committers).
    Readers take the newest one, so a crash leaves either the old or the
    new state visible, never a partial one.
    """
    jvm = spark.sparkContext._jvm
    name = f"_{kind}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    final, fs = _fs(spark, f"{folder}/{name}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish marker {final}")


def markers(spark: SparkSession, folder: str, kind: str) -> list[str]:
    """Texts of all markers of ``kind`` in ``folder``, oldest first."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    prefix = f"_{kind}-"
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.getPath().getName().startswith(prefix)
    )
    return [_read_text(spark, f"{folder}/{n}") for n in names]


def latest_marker(spark: SparkSession, folder: str, kind: str) -> str | None:
    """Text of the newest marker of ``kind`` in ``folder``, or None."""
    found = markers(spark, folder, kind)
    return found[-1] if found else None


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath, fs = _fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def table_path(folder: str, name: str) -> str:
    """Parquet path of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")
