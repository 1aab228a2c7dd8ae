"""Session settings and the shared folders a job may write to.

Jobs never invent machine-local scratch space.  Lineage cuts go to the
folder the cluster names in ``spark.checkpoint.dir``; published tables go
under ``spark.sql.warehouse.dir``.  Both are read from the running session.
"""

from __future__ import annotations

import math
import os
import pathlib
import posixpath
import tempfile
import time
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of landed data.

    Shuffles start with enough partitions that each holds about
    ``target_partition_bytes`` (adaptive execution coalesces the small
    ones), scans split files at the same size, a partition several times
    the target counts as skewed and is split, and streaming state lives in
    RocksDB so the response-id dedup state can exceed executor memory.
    """
    partitions = max(200, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "cinelake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone; hour buckets and dates are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def warehouse_dir(spark: SparkSession) -> str:
    """The shared folder that holds published tables."""
    path = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is read from the session.  When it is unset
    the context's checkpoint directory is used; when that is unset too, a
    folder under the warehouse is chosen and registered, so that
    ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local") and not sc.getConf().contains("spark.sql.warehouse.dir"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        conf_dir = posixpath.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the warehouse for one run of a job."""
    return posixpath.join(warehouse_dir(spark), *parts, "run-" + run_id())


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used by iterative jobs so that plans stay short and a lost executor
    recomputes from the checkpoint, not from the start.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows go to Python tasks in batches of at most so many bytes, so that long texts don't fill a worker's memory.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Functions that run inside tasks refer to this package.  It is sent as one
    zip file, which Spark copies to every executor, in local mode and on
    clusters alike.  Done once per context.  Batches of rows get a size limit.
    """
    sc = spark.sparkContext
    spark.conf.set(*BATCH_BYTES)
    if sc.applicationId in _shipped:
        return
    package = pathlib.Path(__file__).resolve().parent
    path = os.path.join(tempfile.mkdtemp(prefix="cinelake-"), "cinelake.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent))
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
