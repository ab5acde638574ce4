"""Streams that watch the queue: how long messages take to land, and partitions that fall silent.

Both read the queue in the order of ``publicado_em`` and take the queue's own time,
not the clock, so batch sizes and restarts do not change what they report.
What is still open after a micro-batch is written to the checkpoint folder for the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.calendar import MICROS_PER_HOUR, utc_date
from saleslake.sources.files import remove_folder
from saleslake.streaming.ingest import write_lake_stream
from saleslake.streaming.marked import carry_open, merge_runs

SILENCE_PARTS = "particao int, inicio timestamp, ultima struct<em: timestamp, deslocamento: bigint>, fim timestamp"
JUDGED_SCHEMA = "deslocamento bigint, particao int, publicado_em timestamp, confirmado_em timestamp, aberta boolean"
CONFIRMED_SCHEMA = "particao int, deslocamento bigint, em timestamp"


def start_silence_alerts(messages: DataFrame, alerts: str, checkpoint: str, limit_minutes: int = 30, available_now: bool = True) -> StreamingQuery:
    """Report each silence of a queue partition once: more than ``limit_minutes`` without a message.

    The alert comes as soon as any other partition's messages show that the time has
    passed, not with the partition's next message.
    """
    spark, limit = messages.sparkSession, 60_000_000 * limit_minutes
    # A message exactly at the limit still ends no run, so a run ends one microsecond later.
    end = F.timestamp_micros(F.unix_micros("ultima.em") + limit + 1)
    ends = [F.min("inicio").alias("inicio"), F.max("ultima").alias("ultima")]
    close = carry_open(spark, checkpoint, SILENCE_PARTS, merge_runs("particao", ends, end))

    def prepare(batch: DataFrame, trigger: int) -> DataFrame:
        newest = batch.agg(F.max(F.unix_micros("publicado_em"))).first()[0]
        single = batch.select("particao", F.col("publicado_em").alias("inicio"), F.struct(F.col("publicado_em").alias("em"), "deslocamento").alias("ultima"))
        # Messages within a stretch as long as the limit leave no silence between them.
        runs = single.groupBy("particao", F.floor(F.unix_micros("inicio") / limit).alias("trecho")).agg(*ends).drop("trecho").withColumn("fim", end)
        return close(runs, trigger, newest).select(
            "particao", F.col("ultima.em").alias("ultimo_em"), "ultima.deslocamento",
            F.timestamp_micros(F.unix_micros("fim") - 1).alias("alerta_em"), utc_date("ultima.em").alias("dt"),
        )

    rows = messages.select("particao", "publicado_em", "deslocamento")
    return write_lake_stream(rows, alerts, checkpoint, None, available_now, prepare)


def _hour(when: Column | str) -> Column:
    return F.floor(F.unix_micros(when) / MICROS_PER_HOUR)


def first_confirmation(messages: DataFrame, confirmations: DataFrame, deadline_hours: int) -> DataFrame:
    """``messages`` with ``confirmado_em``: the earliest confirmation of their partition, up to the deadline, that covers them.

    Confirmations are kept by hour, with the largest offset of each.  A message looks
    into its own hour, and otherwise into the first later hour that reaches its offset.
    """
    entry = F.struct("em", "deslocamento")
    hours = confirmations.groupBy("particao", _hour("em").alias("hora")).agg(
        F.array_sort(F.collect_list(entry)).alias("lista"), F.max("deslocamento").alias("maior")
    )
    later = hours.groupBy("particao").agg(F.array_sort(F.collect_list(F.struct("hora", "maior"))).alias("horas"))
    limit = F.timestamp_micros(F.unix_micros("publicado_em") + deadline_hours * MICROS_PER_HOUR)

    def earliest(entries: str) -> Column:
        covers = lambda c: (c["deslocamento"] >= F.col("deslocamento")) & c["em"].between(F.col("publicado_em"), limit)
        return F.get(F.filter(entries, covers), F.lit(0))["em"]

    own = hours.select("particao", "hora", "lista")
    found = messages.withColumn("hora", _hour("publicado_em")).join(own, ["particao", "hora"], "left").withColumn("nesta", earliest("lista")).drop("lista")
    reaches = lambda h: (h["hora"] > F.col("hora")) & (h["maior"] >= F.col("deslocamento"))
    next_hour = F.when(F.col("nesta").isNull(), F.get(F.filter("horas", reaches), F.lit(0))["hora"])
    found = found.join(later, "particao", "left").withColumn("hora", next_hour).drop("horas").join(own, ["particao", "hora"], "left")
    return found.withColumn("confirmado_em", F.coalesce("nesta", earliest("lista"))).drop("hora", "nesta", "lista")


def start_landing_delay(
    messages: DataFrame, confirmations: DataFrame, delays: str, checkpoint: str, deadline_hours: int = 24, available_now: bool = True
) -> StreamingQuery:
    """Report when each queue message landed in the lake, or that it had not by its deadline.

    ``confirmations`` say up to which offset a partition has landed; both streams come in
    order of time.  A message waits for its confirmation, and confirmations wait for
    messages that the other stream has yet to bring.
    """
    spark, state = messages.sparkSession, f"{checkpoint}/estado"
    sent = messages.dropDuplicates(["deslocamento"]).select(F.lit(True).alias("mensagem"), "particao", "deslocamento", F.col("publicado_em").alias("em"))
    both = sent.union(confirmations.select(F.lit(False), "particao", "deslocamento", F.col("confirmado_em")))
    written: list[str] = []

    def prepare(batch: DataFrame, trigger: int) -> DataFrame:
        folder, last = f"{state}/{trigger}", f"{state}/{trigger - 1}"
        new, known = batch.where("mensagem"), batch.where("NOT mensagem").drop("mensagem")
        waiting = new.select("deslocamento", "particao", F.col("em").alias("publicado_em"))
        newest = batch.agg(*(F.max(F.when(F.col("mensagem") == side, F.unix_micros("em"))).alias(name) for name, side in (("enviado", True), ("confirmado", False))))
        if trigger:
            waiting = waiting.union(spark.read.schema(JUDGED_SCHEMA).parquet(f"{last}/julgadas").where("aberta").select(waiting.columns))
            known = known.union(spark.read.schema(CONFIRMED_SCHEMA).parquet(f"{last}/confirmacoes").select(known.columns))
            newest = newest.union(spark.read.parquet(f"{last}/tempo").select(newest.columns)).agg(F.max("enviado").alias("enviado"), F.max("confirmado").alias("confirmado"))
        newest.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tempo")
        sent_until, confirmed_until = spark.read.parquet(f"{folder}/tempo").select("enviado", "confirmado").first()
        # Later messages are not older than the newest one, so earlier confirmations are done with.
        known.where(F.unix_micros("em") >= F.lit(sent_until or 0)).write.mode("overwrite").parquet(f"{folder}/confirmacoes")
        over = min(sent_until or 0, confirmed_until or 0) - deadline_hours * MICROS_PER_HOUR
        is_open = F.col("confirmado_em").isNull() & (F.unix_micros("publicado_em") >= over)
        first_confirmation(waiting, known, deadline_hours).withColumn("aberta", is_open).write.mode("overwrite").partitionBy("aberta").parquet(f"{folder}/julgadas")
        written.append(folder)
        while len(written) > 2:
            remove_folder(spark, written.pop(0))
        seconds = (F.unix_micros("confirmado_em") - F.unix_micros("publicado_em")) / 1e6
        closed = spark.read.schema(JUDGED_SCHEMA).parquet(f"{folder}/julgadas").where("NOT aberta").drop("aberta")
        return closed.withColumn("segundos", seconds).withColumn("dt", utc_date("publicado_em"))

    return write_lake_stream(both, delays, checkpoint, None, available_now, prepare)
