"""Small file-system helpers over the Hadoop FileSystem API.

They work on any path Spark can write, object stores included, and only
touch folders that the calling job created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# For tables of many small files.  On local disks, making Hadoop's checksum files takes
# longer than writing the data, whose Parquet pages have checksums of their own.  Other
# file systems are not concerned.
SMALL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def replace_folders(rows: DataFrame, *keys: str) -> DataFrameWriter:
    """A writer into one folder per value of ``keys`` that replaces exactly the
    folders it has rows for, all of them when the whole write has succeeded."""
    return (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .options(**SMALL_FILES).partitionBy(*keys))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a pattern with wildcards."""
    fs, p = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.delete(p, True)


def order_by_time(spark: SparkSession, folders: list[str]) -> None:
    """Give the files of each folder a later modification time than those of
    the folder before it."""
    if not folders:
        return
    fs, first = _fs(spark, folders[0])
    start = fs.getFileStatus(first).getModificationTime()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for i, folder in enumerate(folders):
        for status in fs.listStatus(path(folder)):
            fs.setTimes(status.getPath(), start + i, -1)
