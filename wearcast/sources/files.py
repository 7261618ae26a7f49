"""Hadoop FileSystem helpers for small control files, such as settings and commit markers."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def partition(spark: SparkSession, table: str, **values: str) -> str:
    """Return a table's partition directory for the given partition values."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return child(
        table, *map(catalog_utils.getPartitionPathString, values, values.values())
    )


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_text(spark: SparkSession, location: str, content: str) -> None:
    """Write a single UTF-8 text file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(content.encode())


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a single JSON document."""
    write_text(spark, location, json.dumps(value, indent=2) + "\n")


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a single JSON document."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
