"""Streaming inputs: the sales queue and the store export lines as streaming DataFrames.

Any streaming DataFrame with the queue's columns works (a Kafka topic mapped
to these columns, for example).  Here the tables are read with the file
source, which processes each new file once and records progress in the
query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.sources.queue import MESSAGE_SCHEMA

EXPORT_SCHEMA = "arquivo string, linha int, texto string, carregado_em timestamp"
CONFIRMATION_SCHEMA = "confirmacao_id bigint, particao int, deslocamento bigint, confirmado_em timestamp"


def table_stream(spark: SparkSession, root: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files of table ``name`` under ``root`` as a stream; the table is one file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source takes a plain path for a folder; a pattern finds a single file as well.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def queue_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The sales queue (``mensagens_venda``) as a stream."""
    return table_stream(spark, root, "mensagens_venda", MESSAGE_SCHEMA, max_files)


def export_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Store export lines (``exportacao_vendas``) as a stream."""
    return table_stream(spark, root, "exportacao_vendas", EXPORT_SCHEMA, max_files)


def confirmation_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The log of how far the queue has landed (``confirmacoes_lago``) as a stream."""
    return table_stream(spark, root, "confirmacoes_lago", CONFIRMATION_SCHEMA, max_files)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records of Spark's Kafka source to the queue's message columns.

    ``offset`` becomes ``deslocamento``, ``partition`` ``particao``, the key
    and value (bytes) ``chave`` and ``carga`` as UTF-8 text, ``timestamp``
    ``publicado_em`` and the record headers ``cabecalhos``.  Works on a batch
    or a streaming DataFrame read with ``format("kafka")`` (``includeHeaders``
    set to true).
    """
    headers = (
        F.transform(
            F.col("headers"), lambda h: F.struct(h["key"].alias("chave"), h["value"].cast("string").alias("valor"))
        )
        if "headers" in records.columns
        else F.lit(None).cast("array<struct<chave: string, valor: string>>")
    )
    return records.select(
        F.col("offset").cast("bigint").alias("deslocamento"),
        F.col("partition").cast("int").alias("particao"),
        F.col("key").cast("string").alias("chave"),
        F.col("value").cast("string").alias("carga"),
        F.col("timestamp").cast("timestamp").alias("publicado_em"),
        headers.alias("cabecalhos"),
    )
