"""Session settings and the shared scratch space used to cut lineage.

Iterative operators and streams persist intermediate tables. They write them under
the folder that the session names in ``spark.checkpoint.dir``, which on a cluster
must be shared storage that every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are tuned for: adaptive execution re-plans joins and
# splits skewed partitions at run time, and every instant is handled in UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "pitwall", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session sets it. A local session with no
    setting gets a fresh folder of its own; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="pitwall-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/pitwall/{name}-{uuid.uuid4().hex}"


# Removes the shuffle files of a query when it ends; while it runs, they still serve retries.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and continue from it.

    Used where a plan would otherwise grow with every iteration, where one result
    feeds several branches, or where a result depends on run-time partitioning that
    must be the same for every reader. The written copy cuts the lineage, survives
    lost executors, and gives adaptive execution real sizes for the next joins. The
    shuffle files behind it are not needed any more and are removed.
    """
    return _write(df, scratch_path(df.sparkSession, "stage"))


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one computation, deleted when its result is written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        """:func:`materialize` ``df`` until the computation ends."""
        self._paths.append(scratch_path(self._spark, "stage"))
        return _write(df, self._paths[-1])

    def result(self, df: DataFrame) -> DataFrame:
        """Write the result, which stays, and delete the tables it was made from."""
        done = materialize(df)
        self.clear()
        return done

    def clear(self, keep: int = 0) -> None:
        """Delete all tables but the ``keep`` last ones."""
        old = self._paths[: len(self._paths) - keep]
        self._paths = self._paths[len(old):]
        for path in old:
            jpath = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
