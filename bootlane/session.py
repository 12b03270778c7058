"""Session helpers: a local session for tests and scripts, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Work folders named in this process; no others are ever removed.
_work_dirs: set[str] = set()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "bootlane") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a fresh folder. On a cluster that is
    an error, as executors would not see a folder of the driver's machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="bootlane-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint root for one run's outputs.

    The path itself does not exist yet, so a writer can create it.
    """
    root = checkpoint_root(spark)
    path = f"{root}/bootlane-work/{name}-{uuid.uuid4().hex[:12]}"
    _work_dirs.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``work_dir`` named in this process, with all that was written there.

    Any other path is an error. A folder that was never written, or is gone, is none.
    """
    if path not in _work_dirs:
        raise ValueError(f"not a work folder of this process: {path}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a work folder of its own: computed once, and kept when executors or its sources go."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
