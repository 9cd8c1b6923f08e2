"""Where jobs keep their outputs and state.

Jobs never use a machine-local temporary folder: everything they write goes
under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
Each run takes a fresh sub-folder, so concurrent or repeated runs never
overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder set with ``SparkContext.setCheckpointDir``, if any.

    Sessions without a local SparkContext (Spark Connect) have none; their
    folder comes from the ``spark.checkpoint.dir`` setting alone."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except (AttributeError, NotImplementedError):
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Where none is set, a folder in the warehouse, which executors share as well."""
    root = context_checkpoint_dir(spark) or spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def new_folder(root: str, name: str) -> str:
    """A new, unique folder for ``name`` under ``root``, which earlier runs may have used."""
    return f"{root}/{name}/{uuid.uuid4().hex}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return new_folder(f"{checkpoint_root(spark)}/cartwheel", job)
