"""Spark session settings and the shared working folder.

Jobs that write intermediate or published tables need a folder every executor
can reach. On a cluster that is ``spark.checkpoint.dir``; only a local session
may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts (bad input fails loudly), UTC
# session time, and adaptive execution so that joins with skewed keys are split
# at run time and shuffle partitions are coalesced to their real size.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerflow",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's default settings.

    ``conf`` entries override the defaults. ``master`` is left to the launcher
    when it is None, as it is under spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables that must outlive a task: the session's checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    one gets a fresh temporary folder, registered as its checkpoint folder so
    that later calls return the same place. Any other session without the
    setting is an error, because a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give it a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
