"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution coalesces small shuffles and
# splits skewed join partitions; UTC keeps printed timestamps aligned with the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Only a local session that names none gets a
    temporary folder; on a cluster, executors on other hosts could not read it.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found and re.match(r"local(\[|$)", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forumlens-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach.")
    return found.rstrip("/")


_made: set[str] = set()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    made = f"{shared_dir(spark)}/forumlens/{job}/{uuid.uuid4().hex}"
    _made.add(made)
    return made


def remove_from_run(spark: SparkSession, path: str) -> None:
    """Remove ``path``, which must lie in (or be) a folder that :func:`run_dir` gave to this process."""
    if not any(path == made or path.startswith(f"{made}/") for made in _made) or "/.." in path:
        raise ValueError(f"{path} was not made by this run")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def apply_recommended(spark: SparkSession) -> None:
    """Apply :data:`RECOMMENDED_CONF` to a session (runtime SQL settings only)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def pickle_package_by_value() -> None:
    """Send this package's Python functions to executors by value.

    Grouped pandas functions (applyInPandas and stateful streaming) run in executor
    Python workers; pickled by value they need no copy of the package installed there.
    """
    import forumlens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(forumlens)
