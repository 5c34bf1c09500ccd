"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every ledgerflow job expects: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions (one
# operator can hold a large share of all ledger lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Session setting naming the folder for the tables jobs write. When it is not
# set, tables go under the cluster's checkpoint folder.
OUTPUT_ROOT_CONF = "spark.ledgerflow.outputRoot"


def build_session(master: str | None = None, app_name: str = "ledgerflow", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: the output setting, else the checkpoint folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    return ckpt.rstrip("/") + "/ledgerflow"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the output root."""
    return "/".join([output_root(spark), *parts])


def fresh_output_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the output root (for scratch tables of one run)."""
    return output_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def ship_python_code(*modules) -> None:
    """Send the named packages' Python code with each task that runs it.

    Functions handed to ``mapInPandas`` or ``applyInPandas`` are normally
    pickled by reference, which needs the package installed on every
    executor; registered packages are pickled by value instead, so Python tasks
    run wherever the session runs.
    """
    from pyspark import cloudpickle

    import ledgerflow

    for module in (ledgerflow, *modules):
        cloudpickle.register_pickle_by_value(module)
