"""Operators for preparing language-model training data on Spark.

Each module holds one operator; ``jobs`` applies them to the ``documents``,
``pages`` and ``embeddings`` tables. Nothing outside this package imports it.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def use_in_workers(spark: SparkSession) -> None:
    """Let Python workers look for this package where the driver found it.

    That is enough where all machines share the folder; a cluster can also have
    the package installed or shipped with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))
