"""Arrow functions whose code reaches the Python workers of every executor."""

from __future__ import annotations

import functools
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_PACKAGE = Path(__file__).resolve().parents[1]


@functools.cache
def _send_package(application_id: str) -> None:
    """Have Spark copy this package to the workers, which need not have it installed."""
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{_PACKAGE.name}", "zip", _PACKAGE.parent, _PACKAGE.name)
    SparkSession.active().sparkContext.addPyFile(archive)


_held: dict = {}


def held(shared, build, *details):
    """What `build(shared.value, *details)` gives, kept by this worker until it works on something else.

    Workers outlive their tasks, so what many tasks of one job need is built once, and what an earlier
    job left is let go.
    """
    key = (build, shared, *details)
    if key not in _held:
        _held.clear()
        _held[key] = build(shared.value, *details)
    return _held[key]


def share_package() -> None:
    _send_package(SparkSession.active().sparkContext.applicationId)


def arrow_udf(kind: str):
    """As Spark's arrow_udf with a DDL result type, for functions that use this package."""
    share_package()
    return F.arrow_udf(kind)
