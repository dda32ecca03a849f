"""Send this package to the workers, so that they need no installed copy."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import skylag


def share_package(spark: SparkSession) -> None:
    """Add the package to the session's Python files, once for each application."""
    name = f"skylag-{skylag.__version__}-{spark.sparkContext.applicationId}"
    if any(path.endswith(f"{name}.zip") for path in spark.sparkContext._python_includes):
        return
    source = os.path.dirname(os.path.abspath(skylag.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="skylag-"), name)
    spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(source), os.path.basename(source)))
