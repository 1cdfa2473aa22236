"""Where jobs keep durable intermediate output.

Stored tables, stream checkpoints and lineage cuts go under the shared folder
the cluster names in ``spark.checkpoint.dir``; it must be visible to every
executor, so a machine-local temporary folder is only ever used by a session
that runs in one process (``local[N]``) and names no folder.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        d = tempfile.mkdtemp(prefix="touchline-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors (grouped pandas functions, Python data
    sources) need the package there; it is zipped on the Spark driver and
    distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import touchline

    pkg_dir = os.path.dirname(os.path.abspath(touchline.__file__))
    out = tempfile.mkdtemp(prefix="touchline-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, "touchline"), "zip", os.path.dirname(pkg_dir), "touchline")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/touchline/{job}/{uuid.uuid4().hex}"
