"""Per-category totals over tumbling and sliding time windows.

The same functions serve batch DataFrames and streaming ones (after a
watermark is set).  Window bounds are aligned to the Unix epoch and half open,
``[start, end)``.  Revenue is summed exactly in decimal and turned into a
double only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _measures():
    return [
        F.count(F.lit(1)).alias("qtd_eventos"),
        F.sum("valor_total").alias("_revenue"),
        F.sum("quantidade").alias("qtd_itens"),
    ]


def _flatten(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "categoria",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("qtd_eventos").cast("bigint").alias("qtd_eventos"),
        F.col("_revenue").cast("double").alias("faturamento"),
        F.col("qtd_itens").cast("bigint").alias("qtd_itens"),
    )


def sales_window_agg(events: DataFrame, duration: str = "30 seconds", time_col: str = "data_venda") -> DataFrame:
    """Events, revenue and items per category and tumbling window.

    A null category is its own group; windows without events give no row.
    Grouping on (category, window) lets Spark aggregate partially before the
    shuffle, so a category holding most of the rows does not concentrate in
    one task.
    """
    grouped = events.groupBy("categoria", F.window(time_col, duration).alias("w")).agg(*_measures())
    return _flatten(grouped)


def sliding_window_agg(
    events: DataFrame, length: str = "5 minutes", slide: str = "1 minute", time_col: str = "data_venda"
) -> DataFrame:
    """Per-category totals over sliding windows: every event counts in length/slide windows."""
    grouped = events.groupBy("categoria", F.window(time_col, length, slide).alias("w")).agg(*_measures())
    return _flatten(grouped)
