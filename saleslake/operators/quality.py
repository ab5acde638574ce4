"""Data-quality reports over the raw queue: nulls, lateness, repeats, schema drift, partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.calendar import utc_date
from saleslake.functions.text import is_json_object
from saleslake.session import materialize
from saleslake.sources import queue

_MICROS = 1_000_000


def null_profile(events: DataFrame) -> DataFrame:
    """Per UTC day and event column: rows, nulls and exact distinct non-null values.

    The seven columns are unpivoted into (column, value) pairs so one distinct
    aggregation serves them all; values are compared by an exact text form,
    and times by microseconds since the epoch, which do not depend on the time
    zone.  ``events`` holds one row per ``evento_id`` (as the parsed queue
    does), so that column's distinct count is its non-null count: its values
    are left out of the distinct aggregation and add nothing to the shuffle.
    """
    as_text = {c: F.col(c).cast("string") for c in queue.EVENT_COLUMNS}
    as_text["data_venda"] = F.unix_micros("data_venda").cast("string")
    pairs = [
        F.struct(
            F.lit(c).alias("coluna"),
            (F.lit(None).cast("string") if c == "evento_id" else v).alias("valor"),
            F.col(c).isNull().alias("nulo"),
        )
        for c, v in as_text.items()
    ]
    stacked = events.select(utc_date("data_venda").alias("dt"), F.explode(F.array(*pairs)).alias("p")).select(
        "dt", "p.coluna", "p.valor", "p.nulo"
    )
    grouped = stacked.groupBy("dt", "coluna").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(F.when(F.col("nulo"), 1)).alias("nulos"),
        F.count(F.when(~F.col("nulo"), 1)).alias("_presentes"),
        F.countDistinct("valor").alias("_distintos"),
    )
    distinct = F.when(F.col("coluna") == "evento_id", F.col("_presentes")).otherwise(F.col("_distintos"))
    return grouped.select("dt", "coluna", "linhas", "nulos", distinct.alias("distintos"))


def late_arrival_report(msgs: DataFrame) -> DataFrame:
    """How late valid messages reach the queue, per sale day, in lateness bands."""
    valid = queue.valid_messages(msgs)
    delay = F.unix_micros("publicado_em") - F.unix_micros("data_venda")
    d = F.col("_delay")
    return (
        valid.select(utc_date("data_venda").alias("dt"), delay.alias("_delay"))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("mensagens"),
            F.count(F.when(d < 0, 1)).alias("negativos"),
            F.count(F.when((d >= 0) & (d <= 30 * _MICROS), 1)).alias("ate_30s"),
            F.count(F.when((d > 30 * _MICROS) & (d <= 3600 * _MICROS), 1)).alias("ate_1h"),
            F.count(F.when(d > 3600 * _MICROS, 1)).alias("acima_1h"),
            (F.max(d) / F.lit(float(_MICROS))).alias("atraso_max_s"),
        )
    )


def duplicate_message_report(msgs: DataFrame) -> DataFrame:
    """Per publish day: rows, distinct offsets, verbatim re-reads, valid offsets and retries."""
    day = utc_date("publicado_em")
    raw = msgs.groupBy(day.alias("dia")).agg(
        F.count(F.lit(1)).alias("linhas"), F.countDistinct("deslocamento").alias("deslocamentos")
    )
    # Three narrow columns of the valid offsets, written once: both the first
    # offset per event and the join back read them instead of parsing again.
    valid = materialize(queue.valid_messages(msgs).select("deslocamento", "evento_id", "publicado_em"))
    # First offset of each event by aggregation (partial per task), so an event
    # retried a huge number of times never sits in one task; the join back is
    # split by adaptive execution if one event is hot.
    first = valid.groupBy("evento_id").agg(
        F.min("deslocamento").alias("_first_off"), F.min_by("publicado_em", "deslocamento").alias("_first_pub")
    )
    retries = valid.join(first, "evento_id").select(
        day.alias("dia"),
        (F.col("deslocamento") > F.col("_first_off")).alias("_retry"),
        ((F.unix_micros("publicado_em") - F.unix_micros("_first_pub")) / F.lit(float(_MICROS))).alias("_gap"),
    )
    per_day = retries.groupBy("dia").agg(
        F.count(F.lit(1)).alias("validas"),
        F.count(F.when(F.col("_retry"), 1)).alias("reenvios"),
        F.max(F.when(F.col("_retry"), F.col("_gap"))).alias("atraso_reenvio_max_s"),
    )
    return (
        raw.join(per_day, "dia", "left")
        .select(
            "dia",
            "linhas",
            "deslocamentos",
            (F.col("linhas") - F.col("deslocamentos")).alias("releituras"),
            F.coalesce("validas", F.lit(0)).alias("validas"),
            F.coalesce("reenvios", F.lit(0)).alias("reenvios"),
            "atraso_reenvio_max_s",
        )
    )


def schema_version_profile(msgs: DataFrame) -> DataFrame:
    """Messages per publish day, declared schema version and top-level payload key."""
    is_object = is_json_object("carga")
    return (
        msgs.where(is_object)
        .select(
            utc_date("publicado_em").alias("dia"),
            queue.schema_version("cabecalhos").alias("versao"),
            F.explode(F.json_object_keys("carga")).alias("campo"),
        )
        .groupBy("dia", "versao", "campo")
        .agg(F.count(F.lit(1)).alias("mensagens"))
    )


def queue_partition_profile(msgs: DataFrame) -> DataFrame:
    """Per queue partition: rows, offsets, offset and publish ranges, key and tombstone counts.

    Rows equal in offset are copies, so offsets are first reduced to one row
    each (counting copies); the partition totals then need no distinct
    aggregation except for the keys.
    """
    offsets = msgs.groupBy("deslocamento").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("particao").alias("particao"),
        F.first("chave").alias("chave"),
        F.first(F.col("carga").isNull()).alias("_tomb"),
        F.first("publicado_em").alias("publicado_em"),
    )
    return offsets.groupBy("particao").agg(
        F.sum("_copies").cast("bigint").alias("linhas"),
        F.count(F.lit(1)).alias("mensagens"),
        F.min("deslocamento").alias("deslocamento_min"),
        F.max("deslocamento").alias("deslocamento_max"),
        F.min("publicado_em").alias("primeira_publicacao"),
        F.max("publicado_em").alias("ultima_publicacao"),
        F.count(F.when(F.col("chave").isNull(), 1)).alias("chaves_nulas"),
        F.countDistinct("chave").alias("chaves_distintas"),
        F.count(F.when(F.col("_tomb"), 1)).alias("tombstones"),
    )
