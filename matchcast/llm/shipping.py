"""Distribute this package to Python workers and cache expensive objects on them."""

import io
import threading
import zipfile
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

import matchcast
from matchcast.sources import files
from matchcast.sources.scratch import get_run_folder

_ARCHIVE_NAME = "matchcast-sources.zip"
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()

T = TypeVar("T")


def ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per application, unless it was loaded from an archive."""
    sc = spark.sparkContext
    is_archive = not Path(matchcast.__file__).is_file()
    with _lock:
        if is_archive or sc.applicationId in _shipped_app_ids:
            return
        archive_path = files.join_path(
            get_run_folder(spark), sc.applicationId, _ARCHIVE_NAME
        )
        files.write_bytes(spark, archive_path, _build_archive())
        sc.addPyFile(files.qualify_path(spark, archive_path))
        _shipped_app_ids.add(sc.applicationId)


def worker_singleton(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily creates `factory(*args)` once per Python worker.

    The instance is cached in a broadcast variable, so a worker reuses it across tasks and releases
    it on the first task that does not reference the broadcast.
    """
    ship_package(spark)
    lazy_value_bc = spark.sparkContext.broadcast(_LazyValue(partial(factory, *args)))
    return lambda: lazy_value_bc.value.built


class _LazyValue:
    def __init__(self, factory: Callable):
        self._build = factory

    @cached_property
    def built(self):
        return self._build()


def _build_archive() -> bytes:
    package_dir = Path(matchcast.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
