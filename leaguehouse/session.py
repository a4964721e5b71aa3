"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``store`` has written in this process and not yet removed.
_stored: dict[str, SparkSession] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the results depend on.

    Dates, slugs and calendar days are UTC. ANSI casts make malformed score
    or date text fail loudly instead of turning into NULL. AQE re-plans joins
    at runtime from measured sizes (broadcast when a side proves small) and
    splits skewed shuffle partitions.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.ansi.enabled", "true")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a
    local-mode session without one gets a fresh temporary folder, since there
    every task runs on this machine.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder the whole cluster can reach"
        )
    path = tempfile.mkdtemp(prefix="leaguehouse-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared working folder and read it back.

    Later reads start from the written files, so a lost executor costs a reread
    and no recomputation. The folder goes with ``discard`` or when Python ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    _stored[path] = spark
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the folders of tables made by ``store``; nothing may read them any more."""
    for table in tables:
        _remove(getattr(table, "stored_at", ""))


def _remove(path: str) -> None:
    spark = _stored.pop(path, None)
    if spark is None or spark.sparkContext._jsc is None:
        return
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _remove_all() -> None:
    for path in list(_stored):
        try:
            _remove(path)
        except Exception:  # the JVM may have ended first; the folder then stays
            return
