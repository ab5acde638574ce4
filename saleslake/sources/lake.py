"""The date-partitioned Parquet lake: write, read one day, list and profile files.

Layout: ``<dataset>/dt=YYYY-MM-DD/<file>.parquet`` with ``dt`` only in the path
(the UTC date of an event's time column).  Readers filter on ``dt`` so Spark
prunes whole directories at planning time; per-file facts come from the scan's
``_metadata.file_path`` column and from file listings, never from the driver
opening files one by one.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.calendar import utc_date

#: Tasks for each core that read the footers of a lake's files.
FOOTER_TASKS_PER_CORE = 4


def today_utc() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def with_partition(df: DataFrame, time_col: str = "data_venda", name: str = "dt") -> DataFrame:
    """Adds ``dt``, the UTC date of ``time_col``."""
    return df.withColumn(name, utc_date(time_col))


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str = "append",
    max_rows_per_file: int | None = None,
) -> None:
    """Write a DataFrame that has a ``dt`` column under ``dt=`` directories.

    ``mode='append'`` adds files; ``mode='overwrite'`` replaces only the days
    present in ``df`` (dynamic partition overwrite), leaving other days alone.
    ``max_rows_per_file`` caps rows per file.  A ``rebalance`` hint clusters
    rows by ``dt`` so each task writes few directories, while adaptive
    execution splits a large day over several tasks and merges small ones.
    """
    writer = df.hint("rebalance", "dt").write.mode(mode).partitionBy("dt")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_lake(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """All rows of a lake dataset, with ``dt`` read back from the paths as a date."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def read_day(spark: SparkSession, path: str, day: _dt.date | str | None = None) -> DataFrame:
    """Rows stored under ``dt=day`` (default today, UTC); only that directory is read."""
    day = day or today_utc()
    lake = read_lake(spark, path)
    return lake.where(F.col("dt") == F.lit(str(day)).cast("date"))


def _data_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files of a lake (hidden, metadata and checkpoint files excluded), no content read."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select(F.col("path").alias("caminho"), F.col("length").alias("tamanho"), F.col("modificationTime").alias("modificado_em"), "dt")
    )


def file_rows(spark: SparkSession, path: str, day: _dt.date | str | None = None) -> DataFrame:
    """Rows per data file, counted by a scan that reads no data columns."""
    lake = read_lake(spark, path)
    if day is not None:
        lake = lake.where(F.col("dt") == F.lit(str(day)).cast("date"))
    return lake.groupBy("dt", F.col("_metadata.file_path").alias("caminho")).agg(F.count(F.lit(1)).alias("linhas"))


def list_files(spark: SparkSession, path: str, day: _dt.date | str | None = None) -> DataFrame:
    """One row per data file: dt, full path, size, modification time and row count."""
    files = _data_files(spark, path)
    if day is not None:
        files = files.where(F.col("dt") == F.lit(str(day)).cast("date"))
    rows = file_rows(spark, path, day).drop("dt")
    return files.join(rows, "caminho", "left").select(
        "dt", "caminho", "tamanho", "modificado_em", F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas")
    )


def _file_columns(batches):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for pdf in batches:
        rows, names = [], []
        for uri in pdf["caminho"]:
            fs, inner = pafs.FileSystem.from_uri(uri)
            with fs.open_input_file(inner) as f:
                file = pq.ParquetFile(f)
                rows.append(file.metadata.num_rows)
                names.append(",".join(file.schema_arrow.names))
        yield pd.DataFrame({"dt": pdf["dt"], "caminho": pdf["caminho"], "linhas": rows, "colunas": names})


def file_columns(spark: SparkSession, path: str) -> DataFrame:
    """Each data file's day, path, row count and own column names in file order (read from its footer, per task)."""
    files = _data_files(spark, path).select("dt", "caminho")
    # The listing has a partition for every few files; a Python step for each takes longer than the footers.
    spread = files.repartition(FOOTER_TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "caminho")
    return spread.mapInPandas(_file_columns, f"dt {files.schema['dt'].dataType.simpleString()}, caminho string, linhas bigint, colunas string")


def rank_in_day(files: DataFrame) -> Column:
    """1-based rank of a file's full path among its day's files, by byte order."""
    return F.row_number().over(Window.partitionBy("dt").orderBy(F.col("caminho").cast("binary")))


def batch_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per data file: day, rank of its path within the day, rows and column list; each file is opened once."""
    files = file_columns(spark, path)
    return files.select("dt", rank_in_day(files).cast("int").alias("ordem"), "linhas", "colunas")


def _first_path(spark: SparkSession, path: str, day: _dt.date | str) -> str | None:
    """Full path of the day's data file that sorts first (byte order), chosen from the listing alone."""
    files = _data_files(spark, path).where(F.col("dt") == F.lit(str(day)).cast("date"))
    return files.agg(F.min(F.col("caminho").cast("binary")).cast("string")).first()[0]


def first_file(spark: SparkSession, path: str, day: _dt.date | str | None = None) -> DataFrame:
    """The rows of the day's data file whose full path sorts first (byte order); no other file is opened."""
    day = day or today_utc()
    lake, first = read_lake(spark, path), _first_path(spark, path, day)
    if first is None:
        return lake.limit(0)
    return spark.read.schema(lake.schema).option("basePath", path).parquet(first)


def first_file_profile(spark: SparkSession, path: str, day: _dt.date | str | None = None) -> DataFrame:
    """For the day's first data file: dt, its own column names and its row count; no row for a day without files."""
    day = day or today_utc()
    first = _first_path(spark, path, day)
    rows = spark.read.parquet(first) if first else read_lake(spark, path).drop("dt").limit(0)
    names = F.array(*[F.lit(c) for c in rows.columns])
    profile = rows.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(str(day)).cast("date").alias("dt"), names.alias("column_names"), "num_rows")
    return profile if first else profile.limit(0)
