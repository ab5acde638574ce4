"""Jobs that land the queue in the lake and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import lag
from saleslake.plans.tables import load
from saleslake.session import run_folder
from saleslake.sources import lake
from saleslake.sources.queue import EVENT_COLUMNS, SALES_EVENTS_SQL
from saleslake.streaming import ingest
from saleslake.streaming.sources import queue_stream


def land_queue(spark: SparkSession, root: str, dedup: bool = False) -> str:
    """Stream the whole queue into a new lake folder; returns the lake path."""
    path = run_folder(spark, "eventos" if dedup else "filas")
    checkpoint = run_folder(spark, "checkpoint")
    start = ingest.start_dedup_ingest if dedup else ingest.start_event_ingest
    start(queue_stream(spark, root), path, checkpoint).awaitTermination()
    return path


def queue_to_lake_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid queue messages landed as event rows under dt=, files of at most 50 rows; read back."""
    rows = lake.read_lake(spark, land_queue(spark, root)).select(*EVENT_COLUMNS, "dt")
    # Otherwise every few of the small files would stay a partition, and a file, of their own.
    return rows.hint("rebalance")


def stream_dedup_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Each sales event landed exactly once from the queue stream; read back."""
    return lake.read_lake(spark, land_queue(spark, root, dedup=True)).select(*EVENT_COLUMNS, "dt")


def queue_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per queue partition and hour, how far the event lake is behind the queue, in messages and seconds."""
    return lag.consumer_lag(load(spark, root, "mensagens_venda"), load(spark, root, "confirmacoes_lago"))


# DuckDB statements of the same results.
QUEUE_TO_LAKE_INGEST_SQL = SALES_EVENTS_SQL + """
SELECT DISTINCT ON (deslocamento) evento_id, cliente_id, produto_id, categoria, quantidade, valor_total, data_venda,
       CAST(data_venda AS DATE) AS dt
FROM valid
"""

STREAM_DEDUP_INGEST_SQL = SALES_EVENTS_SQL + """
SELECT evento_id, cliente_id, produto_id, categoria, quantidade, valor_total, data_venda, CAST(data_venda AS DATE) AS dt FROM sales
"""

STREAM_ENRICHED_SALES_SQL = SALES_EVENTS_SQL + """
SELECT s.evento_id, s.cliente_id, s.produto_id, s.categoria, s.quantidade, s.valor_total, s.data_venda,
       p.nome AS nome_produto, p.preco_lista, c.segmento, c.uf
FROM sales s LEFT JOIN produtos p ON s.produto_id = p.produto_id LEFT JOIN consumidores c ON s.cliente_id = c.cliente_id
"""

STREAM_RUNNING_CATEGORY_TOTALS_SQL = SALES_EVENTS_SQL + """
SELECT categoria, count(*) AS eventos, CAST(sum(valor_total) AS DECIMAL(18,2)) AS faturamento,
       CAST(sum(quantidade) AS BIGINT) AS itens, max(data_venda) AS ultima_venda
FROM sales GROUP BY 1
"""

# With the whole queue read in one micro-batch no event is late, and the
# windows appended are those closed by the final watermark.
STREAM_CATEGORY_WINDOWS_SQL = SALES_EVENTS_SQL + """
, w AS (
  SELECT categoria,
         time_bucket(INTERVAL 30 SECOND, data_venda, TIMESTAMP '1970-01-01') AS window_start,
         count(*) AS qtd_eventos, CAST(sum(valor_total) AS DOUBLE) AS faturamento, CAST(sum(quantidade) AS BIGINT) AS qtd_itens
  FROM sales GROUP BY 1, 2)
SELECT categoria, window_start, window_start + INTERVAL 30 SECOND AS window_end, qtd_eventos, faturamento, qtd_itens,
       CAST(window_start AS DATE) AS dt
FROM w
WHERE window_start + INTERVAL 30 SECOND <= (SELECT max(data_venda) FROM valid) - INTERVAL 30 SECOND
"""

QUEUE_CONSUMER_LAG_SQL = """
WITH m AS (SELECT DISTINCT particao, deslocamento, epoch_us(publicado_em) AS t FROM mensagens_venda),
c AS (SELECT DISTINCT particao, deslocamento, epoch_us(confirmado_em) AS t FROM confirmacoes_lago),
fim AS (SELECT max(t) // 3600000000 AS h FROM (SELECT t FROM m UNION ALL SELECT t FROM c)),
g AS (SELECT particao, unnest(range(min(t) // 3600000000, (SELECT h FROM fim) + 1)) AS h FROM m GROUP BY 1),
f AS (SELECT g.particao, g.h, max(m.deslocamento) AS fila, arg_max(m.t, m.deslocamento) AS t_fila
      FROM g JOIN m ON m.particao = g.particao AND m.t < (g.h + 1) * 3600000000 GROUP BY 1, 2),
l AS (SELECT f.*, (SELECT max(c.deslocamento) FROM c WHERE c.particao = f.particao AND c.t < (f.h + 1) * 3600000000) AS lago FROM f)
SELECT l.particao, make_timestamp(l.h * 3600000000) AS hora, l.fila AS deslocamento_fila, l.lago AS deslocamento_lago,
       count(*) FILTER (WHERE l.lago IS NULL OR m.deslocamento > l.lago) AS mensagens_atraso,
       (l.t_fila - arg_max(m.t, m.deslocamento) FILTER (WHERE m.deslocamento <= l.lago)) / 1e6 AS segundos_atraso
FROM l JOIN m ON m.particao = l.particao AND m.t < (l.h + 1) * 3600000000
GROUP BY l.particao, l.h, l.fila, l.lago, l.t_fila
"""
