"""Fitted models, and tables made with them, kept in the shared folder for later sessions."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from flowlens.session import checkpoint_root
from flowlens.sources.tables import file_system, folder_names, input_version, modified

#: Part of every version; raise it when models that were kept earlier must not be used any more.
FORMAT = 1
#: An empty file that is created once everything beside it is written.
MARK = "published"

_LOADED: dict = {}


def kept(spark: SparkSession, root: str, name: str, settings: Any, make: Callable[[str], None],
         load: Callable[[str], Any]) -> Any:
    """What ``load`` reads from a folder that ``make`` has written, in this session or in an earlier one.

    The version of a model comes from the labelled tables in ``root`` and from its ``settings``; if either changes,
    ``make`` runs again. Each run writes to a folder of its own, which others find only when it is complete, so a run that
    fails leaves nothing that could be loaded. If two sessions publish the same version, later ones use the first by name.
    """
    version = (FORMAT, *input_version(spark, root), repr(settings))
    key = spark.sparkContext.applicationId, name, version
    if key not in _LOADED:
        folder = f"{checkpoint_root(spark)}/models/{name}/{hashlib.sha256(repr(version).encode()).hexdigest()[:20]}"
        _LOADED[key] = load(_published(spark, folder) or _publish(spark, folder, make))
    return _LOADED[key]


def _published(spark: SparkSession, folder: str) -> str | None:
    for run in folder_names(spark, folder):
        if modified(spark, f"{folder}/{run}/{MARK}") is not None:
            return f"{folder}/{run}/model"
    return None


def _publish(spark: SparkSession, folder: str, make: Callable[[str], None]) -> str:
    run = f"{folder}/{uuid.uuid4().hex[:12]}"
    make(f"{run}/model")
    mark, files = file_system(spark, f"{run}/{MARK}")
    files.create(mark).close()
    return f"{run}/model"
