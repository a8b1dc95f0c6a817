"""Session helpers: shared work folders and size checks.

Jobs that write (loads, appends, exports, model stores) place their output
under the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session with no such setting falls back to a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up in a private folder when a local session has none."""
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster session")
        root = tempfile.mkdtemp(prefix="riverline-")
    context.setCheckpointDir(root)
    return context._jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job; the first write makes it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Grouped Arrow UDFs run package code in executor Python workers, which
    do not see the driver's ``sys.path``; the package is zipped and added
    with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="riverline-code-")
    archive = os.path.join(out_dir, "riverline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
