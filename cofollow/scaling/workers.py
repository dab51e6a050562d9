"""Environment setup for Python workers on the executors."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def add_package_to_worker_path() -> None:
    """Extend ``PYTHONPATH`` so workers that share this filesystem can import the package without ``--py-files``."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])
