"""How far the event lake is behind the sales queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.session import write_shared

#: Messages of a queue partition that are counted together, on average.
RANGE_MESSAGES = 100_000


def _reached(sent: DataFrame, marks: DataFrame, range_messages: int) -> DataFrame:
    """Per confirmed offset (particao, deslocamento_lago): messages up to it, and when the last of them was sent.

    Each partition's offsets are cut into ranges of equal width.  Whole ranges are
    counted first; only messages in a range that holds a confirmed offset are sorted.
    """
    limits = sent.groupBy("particao").agg(F.min("deslocamento").alias("de"), F.max("deslocamento").alias("ate"), F.count(F.lit(1)).alias("n"))
    ranges = F.ceil(F.col("n") / range_messages)
    width = limits.select("particao", "de", (F.col("ate") - F.col("de")).alias("vao"), ranges.alias("faixas"))
    width = width.select("particao", "de", F.expr("vao div faixas + 1").alias("largura"))
    events = sent.select("particao", "deslocamento", "publicado_em", F.lit(0).alias("marca")).union(
        marks.select("particao", "deslocamento_lago", F.lit(None).cast("timestamp"), F.lit(1))
    )
    # Offsets confirmed before the first message all fall into range -1.
    placed = events.join(width, "particao").withColumn(
        "faixa", F.when(F.col("deslocamento") < F.col("de"), -1).otherwise(F.expr("(deslocamento - de) div largura"))
    )
    placed = placed.select("particao", "faixa", "deslocamento", "publicado_em", "marca")
    newest = F.max(F.when(F.col("marca") == 0, F.struct("deslocamento", "publicado_em")))
    whole = placed.groupBy("particao", "faixa").agg(F.count("publicado_em").alias("n"), newest.alias("ultima"), F.max("marca").alias("marcada"))
    before = Window.partitionBy("particao").orderBy("faixa").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select(
        "particao", "faixa", "marcada", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("antes"),
        F.max("ultima").over(before)["publicado_em"].alias("publicado_antes"),
    ).where("marcada = 1")
    inside = Window.partitionBy("particao", "faixa").orderBy("deslocamento", "marca").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(whole, ["particao", "faixa"]).select(
        "particao", F.col("deslocamento").alias("deslocamento_lago"), "marca",
        (F.col("antes") + F.count("publicado_em").over(inside)).alias("ate_aqui"),
        F.coalesce(F.last("publicado_em", ignorenulls=True).over(inside), "publicado_antes").alias("publicado_lago"),
    ).where("marca = 1").drop("marca")


def consumer_lag(messages: DataFrame, confirmations: DataFrame, range_messages: int = RANGE_MESSAGES) -> DataFrame:
    """Per queue partition and UTC hour: newest message, newest landed one, and the distance between them.

    A confirmation says that the lake holds the partition's messages up to an
    offset.  All values hold at the end of the hour.  Each message's running
    position in its partition turns "messages above the landed offset" into a
    difference of two counts, so no message meets a confirmation one by one.
    Each hour of a partition is summed first; only hours, and the few offsets
    that were confirmed, are then compared across time.
    """
    hour = lambda t: F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)
    sent = messages.where("deslocamento IS NOT NULL AND publicado_em IS NOT NULL")
    sent = write_shared(sent.groupBy("particao", "deslocamento").agg(F.min("publicado_em").alias("publicado_em")), "mensagens")
    sent_hours = sent.groupBy("particao", hour("publicado_em").alias("hora")).agg(
        F.max(F.struct("deslocamento", "publicado_em")).alias("ultima"), F.count(F.lit(1)).alias("n")
    )
    landed = confirmations.where("deslocamento IS NOT NULL AND confirmado_em IS NOT NULL")
    landed_hours = landed.groupBy("particao", hour("confirmado_em").alias("hora")).agg(F.max("deslocamento").alias("confirmado"))

    last = sent_hours.agg(F.max("hora").alias("h")).union(landed_hours.agg(F.max("hora"))).agg(F.max("h")).first()[0]
    grid = sent_hours.groupBy("particao").agg(F.min("hora").alias("inicio"))
    grid = grid.select("particao", F.explode(F.sequence("inicio", F.lit(last), F.expr("INTERVAL 1 HOUR"))).alias("hora"))
    # A partition confirmed before its first message starts from that confirmation.
    rows = grid.join(sent_hours, ["particao", "hora"], "left").join(landed_hours, ["particao", "hora"], "full")
    past = Window.partitionBy("particao").orderBy("hora").rowsBetween(Window.unboundedPreceding, 0)
    hours = rows.select(
        "particao", "hora",
        F.max("ultima").over(past).alias("ultima"),
        F.coalesce(F.sum("n").over(past), F.lit(0)).alias("enviadas"),
        F.max("confirmado").over(past).alias("deslocamento_lago"),
    ).join(grid, ["particao", "hora"], "left_semi")

    # Messages sent by the end of an hour and not above its landed offset, and the newest of them.
    marks = hours.where("deslocamento_lago IS NOT NULL")
    reached = _reached(sent, marks.select("particao", "deslocamento_lago").distinct(), range_messages)
    out = hours.join(reached, ["particao", "deslocamento_lago"], "left")
    seconds = (F.unix_micros("ultima.publicado_em") - F.unix_micros("publicado_lago")) / 1e6
    return out.select(
        "particao", "hora", F.col("ultima.deslocamento").alias("deslocamento_fila"), "deslocamento_lago",
        (F.col("enviadas") - F.coalesce("ate_aqui", F.lit(0))).alias("mensagens_atraso"), seconds.alias("segundos_atraso"),
    )
