"""Shipping this package to the executors of a running session.

Python tasks (``mapInPandas``, pandas UDFs) import ``sparkrelay`` on the
executors.  ``spark-submit --py-files`` or an installed wheel does that on a
cluster; :func:`ship_package` does it for a session that already runs.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and add it to the session's Python files (once per context)."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="sparkrelay-code-")
    archive = os.path.join(folder, "sparkrelay.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
