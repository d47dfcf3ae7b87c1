"""Session helpers: a tuned local session and the shared work folder.

Jobs that write tables (archives, report tables, evidence tables) put them under
one root.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only
when the setting is absent *and* Spark runs in local mode (tests, laptops) do we
create a fresh scratch folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "gridlens") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Otherwise, in local
    mode only, a new scratch folder is made and registered as the checkpoint
    folder so later calls agree.  On a cluster without the setting this raises,
    because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="gridlens-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path under :func:`work_root` (parts joined with '/')."""
    return "/".join([work_root(spark), *[p.strip("/") for p in parts]])


def source_root(spark: SparkSession, base_dir: str) -> str:
    """Default output folder of the jobs run over the tables in ``base_dir``.

    Jobs accumulate (archives merge new rows, tag tables merge new batches,
    report tables keep one partition per report date), so each source folder
    gets its own output folder under the work root: running the same job over
    another market's tables never merges into this one's tables.
    """
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    name = base_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
    return work_path(spark, "jobs", f"{name}-{key}")


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the work root for one run of ``name``."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared work folder.

    Used for small tables keyed by unit (the fleet, the outages of a report) that
    many later lookups read: without it each lookup would re-run the scans and
    row-order passes over the large telemetry tables that produced them.  The
    checkpoint lives in the folder named by ``spark.checkpoint.dir``, so losing
    an executor later does not force the recomputation either.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
