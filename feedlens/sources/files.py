"""Path utilities that use the Hadoop FileSystem API to work on any file system Spark supports."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return []
    # Fetching one "{path,path}" string over Py4J is much faster than fetching thousands of objects.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return re.split(f",(?={fs.getUri().getScheme()}:)", listing[1:-1])


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)
