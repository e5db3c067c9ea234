"""Making the package importable by Python workers.

Vectorised UDFs and ``mapInPandas`` bodies live in this package, so every
Python worker must be able to import it. On a cluster, install the package
on the executors or pass it with ``--py-files``; from a notebook or script,
:func:`ship_package` adds a zip of the installed package to the session.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip this package once per SparkContext and add it to every Python worker's path."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) need the package installed on the cluster.
        return
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    # The zip is built on the driver and served to the executors by the SparkContext.
    target = os.path.join(tempfile.mkdtemp(prefix="pixlake-pkg-"), "pixlake.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, names in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("pixlake", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
