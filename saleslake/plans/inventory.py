"""Jobs over the cloud inventory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import inventory as inv
from saleslake.plans.tables import load
from saleslake.sources.inventory import flatten_instances


def cloud_inventory_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per instance entry with snapshot, account, time, id, type and state name."""
    return flatten_instances(load(spark, root, "inventario_nuvem"))


def instance_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Last known type and state of every instance."""
    return inv.instance_latest_state(cloud_inventory_flatten(spark, root))


def instance_type_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Instances per region, type and last known state."""
    return inv.instance_type_state_counts(instance_latest_state(spark, root), load(spark, root, "inventario_nuvem"))


def instance_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """State transitions of each instance across snapshots."""
    return inv.instance_state_changes(cloud_inventory_flatten(spark, root))


def account_daily_running_instances(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots and running instances per account and day."""
    return inv.account_daily_running_instances(load(spark, root, "inventario_nuvem"), cloud_inventory_flatten(spark, root))


def account_concurrent_instances(spark: SparkSession, root: str) -> DataFrame:
    """Most instances running at the same time and total running hours, per account and day."""
    return inv.account_concurrent_instances(load(spark, root, "inventario_nuvem"), cloud_inventory_flatten(spark, root))


# DuckDB statements of the same results.
INVENTORY_ENTRIES_SQL = """
WITH d AS (SELECT coleta_id, conta, regiao, make_timestamp(epoch_us(coletado_em)) AS coletado_em, documento::JSON AS j
           FROM inventario_nuvem WHERE json_valid(documento))
, r AS (SELECT coleta_id, conta, coletado_em, unnest(CAST(json_extract(j, '$.Reservations') AS JSON[])) AS res
        FROM d WHERE json_type(j, '$.Reservations') = 'ARRAY')
, i AS (SELECT coleta_id, conta, coletado_em, unnest(CAST(json_extract(res, '$.Instances') AS JSON[])) AS inst
        FROM r WHERE json_type(res, '$.Instances') = 'ARRAY')
, e AS (SELECT coleta_id, conta, coletado_em, json_extract_string(inst, '$.InstanceId') AS id,
               json_extract_string(inst, '$.InstanceType') AS tipo, json_extract_string(inst, '$.State.Name') AS estado FROM i)
, s AS (SELECT id, coleta_id, any_value(conta) AS conta, any_value(coletado_em) AS coletado_em, max(tipo) AS tipo, max(estado) AS estado
        FROM e WHERE id IS NOT NULL GROUP BY 1, 2)
, latest AS (SELECT id, conta, coleta_id, coletado_em AS visto_em, tipo, estado, count(*) OVER (PARTITION BY id) AS coletas FROM s
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY coletado_em DESC, coleta_id DESC) = 1)
"""

CLOUD_INVENTORY_FLATTEN_SQL = INVENTORY_ENTRIES_SQL + "SELECT coleta_id, conta, coletado_em, id, tipo, estado FROM e"

INSTANCE_LATEST_STATE_SQL = INVENTORY_ENTRIES_SQL + "SELECT * FROM latest"

INSTANCE_TYPE_STATE_COUNTS_SQL = INVENTORY_ENTRIES_SQL + """
SELECT n.regiao, l.tipo, l.estado, count(*) AS instancias
FROM latest l LEFT JOIN inventario_nuvem n USING (coleta_id) GROUP BY 1, 2, 3
"""

INSTANCE_STATE_CHANGES_SQL = INVENTORY_ENTRIES_SQL + """
, c AS (SELECT id, coleta_id, coletado_em, max(estado) AS estado FROM e WHERE id IS NOT NULL AND estado IS NOT NULL GROUP BY 1, 2, 3)
, l AS (SELECT *, lag(estado) OVER (PARTITION BY id ORDER BY coletado_em, coleta_id) AS de FROM c)
SELECT id, coleta_id, coletado_em, de, estado AS para FROM l WHERE de IS NOT NULL AND de <> estado
"""

ACCOUNT_DAILY_RUNNING_INSTANCES_SQL = INVENTORY_ENTRIES_SQL + """
, t AS (SELECT conta, CAST(make_timestamp(epoch_us(coletado_em)) AS DATE) AS dia, count(*) AS coletas FROM inventario_nuvem GROUP BY 1, 2)
, r2 AS (SELECT conta, CAST(coletado_em AS DATE) AS dia, count(DISTINCT id) AS em_execucao FROM e WHERE estado = 'running' AND id IS NOT NULL GROUP BY 1, 2)
SELECT t.conta, t.dia, t.coletas, coalesce(r2.em_execucao, 0) AS em_execucao FROM t LEFT JOIN r2 USING (conta, dia)
"""

# Counts the runs that cover each start of a run and each midnight, and adds up each run's part of a day.
ACCOUNT_CONCURRENT_INSTANCES_SQL = INVENTORY_ENTRIES_SQL + """
, a AS (SELECT conta, min(epoch_us(coletado_em)) AS de, max(epoch_us(coletado_em)) AS fim FROM inventario_nuvem GROUP BY 1)
, c AS (SELECT conta, id, epoch_us(coletado_em) AS t, coleta_id, max(estado) AS estado FROM e WHERE id IS NOT NULL AND estado IS NOT NULL GROUP BY ALL)
, n AS (SELECT *, lead(t) OVER (PARTITION BY conta, id ORDER BY t, coleta_id) AS ate FROM c)
, x AS (SELECT n.conta, t, coalesce(ate, fim + 1) AS ate, least(coalesce(ate, fim), fim) AS parado FROM n JOIN a USING (conta) WHERE estado = 'running')
, g AS (SELECT conta, unnest(range(de // 86400000000, fim // 86400000000 + 1)) AS d FROM a)
, q AS (SELECT conta, d, d * 86400000000 AS t FROM g UNION SELECT conta, t // 86400000000, t FROM x)
, k AS (SELECT q.conta, q.d, q.t, count(x.t) AS ativas FROM q LEFT JOIN x ON x.conta = q.conta AND x.t <= q.t AND q.t < x.ate GROUP BY ALL)
, p AS (SELECT conta, d, max(ativas) AS pico, arg_max(t, struct_pack(ativas, antes := -t)) AS em FROM k GROUP BY 1, 2)
, h AS (SELECT g.conta, g.d, sum(greatest(least(parado, (g.d + 1) * 86400000000) - greatest(x.t, g.d * 86400000000), 0)) AS tempo
        FROM g JOIN x ON x.conta = g.conta GROUP BY 1, 2)
SELECT p.conta, DATE '1970-01-01' + CAST(p.d AS INTEGER) AS dia, pico, CASE WHEN pico > 0 THEN make_timestamp(em) END AS pico_em,
       CAST(coalesce(tempo, 0) AS DOUBLE) / 3600000000 AS horas
FROM p LEFT JOIN h ON h.conta = p.conta AND h.d = p.d
"""
