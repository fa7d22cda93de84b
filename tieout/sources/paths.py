"""Where jobs keep their outputs.

Outputs go to ``spark.tieout.output.dir`` when it is set, and otherwise under
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tieout.output.dir"


def output_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError(f"set spark.checkpoint.dir to a shared folder, or {OUTPUT_DIR_CONF}")
    return shared.rstrip("/") + "/tieout"


def dataset_tag(source: str) -> str:
    """A short stable name for an input folder."""
    base = os.path.basename(source.rstrip("/")) or "root"
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The stable output folder of ``job`` run over the tables in ``source``."""
    return f"{output_root(spark)}/{job}/{dataset_tag(source)}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new output folder of its own for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
