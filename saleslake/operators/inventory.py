"""Fleet reports over flattened cloud inventory entries.

Every per-instance step groups by instance id; an instance has at most one
row per snapshot, so a group grows with the number of snapshots, never with
the size of the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date


def per_snapshot(entries: DataFrame) -> DataFrame:
    """One row per (instance, snapshot); disagreeing entries keep the greatest non-null value."""
    return entries.where(F.col("id").isNotNull()).groupBy("id", "coleta_id").agg(
        F.first("conta").alias("conta"),
        F.first("coletado_em").alias("coletado_em"),
        F.max("tipo").alias("tipo"),
        F.max("estado").alias("estado"),
    )


def instance_latest_state(entries: DataFrame) -> DataFrame:
    """Last known account, snapshot, type and state of every instance, with its snapshot count."""
    snaps = per_snapshot(entries)
    latest = F.max_by(
        F.struct("conta", "coleta_id", "coletado_em", "tipo", "estado"), F.struct("coletado_em", "coleta_id")
    )
    return snaps.groupBy("id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("coletas")).select(
        "id",
        F.col("_l.conta").alias("conta"),
        F.col("_l.coleta_id").alias("coleta_id"),
        F.col("_l.coletado_em").alias("visto_em"),
        F.col("_l.tipo").alias("tipo"),
        F.col("_l.estado").alias("estado"),
        "coletas",
    )


def instance_type_state_counts(latest: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Instances per region (of their latest snapshot), type and state."""
    regions = snapshots.select("coleta_id", "regiao")
    return (
        latest.join(regions, "coleta_id", "left")
        .groupBy("regiao", "tipo", "estado")
        .agg(F.count(F.lit(1)).alias("instancias"))
    )


def instance_state_changes(entries: DataFrame) -> DataFrame:
    """Each change of an instance's state between its successive snapshots."""
    snaps = per_snapshot(entries.where(F.col("estado").isNotNull()))
    w = Window.partitionBy("id").orderBy("coletado_em", "coleta_id")
    prev = F.lag("estado").over(w)
    return (
        snaps.withColumn("de", prev)
        .where(F.col("de").isNotNull() & (F.col("de") != F.col("estado")))
        .select("id", "coleta_id", "coletado_em", "de", F.col("estado").alias("para"))
    )


def account_daily_running_instances(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Per account and UTC day: snapshots taken and distinct instances seen running."""
    taken = snapshots.groupBy("conta", utc_date("coletado_em").alias("dia")).agg(F.count(F.lit(1)).alias("coletas"))
    running = (
        entries.where((F.col("estado") == "running") & F.col("id").isNotNull())
        .groupBy("conta", utc_date("coletado_em").alias("dia"))
        .agg(F.countDistinct("id").alias("em_execucao"))
    )
    return taken.join(running, ["conta", "dia"], "left").select(
        "conta", "dia", "coletas", F.coalesce("em_execucao", F.lit(0)).cast("bigint").alias("em_execucao")
    )


def account_concurrent_instances(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Per account and UTC day: most instances running at once, when that was first so, and running hours in all.

    An instance keeps the state of a snapshot until the next one that lists it.  Each
    start and end of a run becomes +1 or -1 at its instant; the running sum is the
    number of instances at any time.  Midnights are instants without a change, so no
    stretch between two instants spans two days.
    """
    seen = entries.where("id IS NOT NULL AND estado IS NOT NULL").groupBy("conta", "id", "coletado_em", "coleta_id").agg(F.max("estado").alias("estado"))
    following = F.lead("coletado_em").over(Window.partitionBy("conta", "id").orderBy("coletado_em", "coleta_id"))
    runs = seen.withColumn("ate", following).where("estado = 'running'")
    changes = runs.select("conta", F.explode(F.array(
        F.struct(F.unix_micros("coletado_em").alias("instante"), F.lit(1).alias("muda")), F.struct(F.unix_micros("ate").alias("instante"), F.lit(-1).alias("muda"))
    )).alias("m")).select("conta", "m.*").where("instante IS NOT NULL")

    spans = snapshots.groupBy("conta").agg(F.min("coletado_em").alias("de"), F.max("coletado_em").alias("fim"))
    days = spans.select("conta", F.explode(F.sequence(utc_date("de"), utc_date("fim"), F.expr("INTERVAL 1 DAY"))).alias("dia"))
    midnights = days.select("conta", (F.unix_date("dia").cast("long") * MICROS_PER_DAY).alias("instante"), F.lit(0).alias("muda"))
    instants = changes.union(midnights).groupBy("conta", "instante").agg(F.sum("muda").alias("muda"))

    by_time = Window.partitionBy("conta").orderBy("instante")
    level = instants.join(spans.select("conta", F.unix_micros("fim").alias("fim")), "conta").select(
        "conta", "instante", F.sum("muda").over(by_time).alias("ativas"), F.coalesce(F.lead("instante").over(by_time), "fim").alias("depois")
    )
    day = F.date_from_unix_date(F.floor(F.col("instante") / MICROS_PER_DAY).cast("int"))
    peak = F.max(F.struct("ativas", (-F.col("instante")).alias("antes")))
    per_day = level.groupBy("conta", day.alias("dia")).agg(peak.alias("p"), F.sum(F.col("ativas") * (F.col("depois") - F.col("instante"))).alias("tempo"))
    return per_day.select(
        "conta", "dia", F.col("p.ativas").alias("pico"), F.when(F.col("p.ativas") > 0, F.timestamp_micros(-F.col("p.antes"))).alias("pico_em"),
        (F.col("tempo") / MICROS_PER_HOUR).alias("horas"),
    )
