"""Session settings the jobs are tuned for, and the shared folder they write to.

Jobs never pick a machine-local folder on a cluster: intermediate and output
tables go under the shared folder named by `spark.checkpoint.dir`. Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for the ETL and report jobs: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions (one customer can hold a large share of all transactions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "ledgerlens", master: str | None = None):
    """A session builder with the recommended settings and the web UI off."""
    b = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


# Target size of one shuffle partition when sizing partitions from the input.
TARGET_PARTITION_BYTES = 1536 * 1024 * 1024


def scale_conf(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Shuffle settings for a job reading about `input_bytes`.

    Input splits and shuffle partitions hold about `target_bytes` each. Every
    map task writes a block for every shuffle partition, and the driver keeps
    track of them all, so their number grows with the square of the partitions:
    at 100 TB, partitions of 128 MB would need hundreds of billions of blocks.
    """
    partitions = max(200, -(-int(input_bytes) // int(target_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(int(target_bytes), 256 * 1024 * 1024)),
        "spark.sql.files.maxPartitionBytes": str(int(target_bytes) if partitions > 10_000 else 128 * 1024 * 1024),
    }


def input_bytes(df: DataFrame) -> int:
    """The size of the files that a frame is read from; in-memory tables count nothing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < 1 << 62)


def apply_recommended(spark: SparkSession) -> None:
    """Applies the runtime-settable recommended settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (`spark.checkpoint.dir`). A local session without the
    setting gets a new folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
