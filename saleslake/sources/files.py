"""Files and folders of a lake, reached through Hadoop, so every storage that Spark reads works."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: Files moved at the same time; a move is a copy, and so slow, on an object store.
MOVES_AT_ONCE = 32


def _located(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, fs = _located(spark, path)
    return fs.exists(place)


def make_folder(spark: SparkSession, path: str) -> None:
    place, fs = _located(spark, path)
    fs.mkdirs(place)


def whole_folders(spark: SparkSession, path: str, name: str) -> list[str]:
    """The folders ``name=<value>`` under ``path`` that a finished job has written."""
    place, fs = _located(spark, f"{path}/{name}=*/_SUCCESS")
    return [status.getPath().getParent().toString() for status in fs.globStatus(place)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a working folder; only for folders that the calling job created itself."""
    place, fs = _located(spark, path)
    fs.delete(place, True)


def add_files(spark: SparkSession, staged: str, lake: str) -> None:
    """Move the Parquet files under ``staged``'s ``dt=`` folders to the same days of ``lake``.

    File names are unique, so a name that the lake already has was moved before.
    A day new to the lake moves as a whole.
    """
    make_folder(spark, lake)
    target, fs = _located(spark, lake)
    path = spark._jvm.org.apache.hadoop.fs.Path

    def add_day(day) -> list:
        """Moves a new day whole; gives the files, and where they go, of one that the lake has."""
        place = path(target, day.getPath().getName())
        if not fs.exists(place) and fs.rename(day.getPath(), place):
            return []
        files = [file.getPath() for file in fs.globStatus(path(day.getPath(), "*.parquet"))]
        return [(file, path(place, file.getName())) for file in files]

    def move(file, moved) -> None:
        if not fs.rename(file, moved) and not fs.exists(moved):
            raise OSError(f"could not move {file} to {moved}; are both in one file system?")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        left = [pair for pairs in pool.map(add_day, fs.globStatus(path(f"{staged}/dt=*"))) for pair in pairs]
        for _ in pool.map(lambda pair: move(*pair), left):
            pass
