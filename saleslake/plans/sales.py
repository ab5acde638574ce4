"""Jobs over the queue's sales events: parsing, windows, daily, customer and product reports.

Each job reads the raw tables under ``root`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import approx, customers, daily, enrich, products, quality, windows
from saleslake.plans.tables import load
from saleslake.session import shared_root, write_shared
from saleslake.sources import queue
from saleslake.sources.queue import SALES_EVENTS_SQL, canonical_category_sql


def _events(spark: SparkSession, root: str, extras=()) -> DataFrame:
    return queue.sales_events(load(spark, root, "mensagens_venda"), extras)


def partition_date_key(spark: SparkSession, root: str, base: str = "/lake/eventos") -> DataFrame:
    """Each event's UTC sale date as YYYY-MM-DD and the lake folder it lands in under ``base``."""
    from pyspark.sql import functions as F

    from saleslake.functions.calendar import partition_prefix, utc_date

    return _events(spark, root).select(
        "evento_id",
        F.date_format(utc_date("data_venda"), "yyyy-MM-dd").alias("dia"),
        partition_prefix("data_venda", base).alias("prefixo"),
    )


def queue_event_parse(spark: SparkSession, root: str) -> DataFrame:
    """The queue's sales events: seven typed columns, one row per evento_id."""
    return _events(spark, root)


def sales_window_agg(spark: SparkSession, root: str, duration: str = "30 seconds") -> DataFrame:
    """Events, revenue and items per category and tumbling window over all sales."""
    return windows.sales_window_agg(_events(spark, root), duration)


def sliding_category_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per-category totals over 5-minute windows sliding every minute."""
    return windows.sliding_window_agg(_events(spark, root), "5 minutes", "1 minute")


def malformed_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every message whose payload fails validation, with the reason, one per offset; read back from the quarantine written."""
    return write_shared(queue.quarantine(load(spark, root, "mensagens_venda")), "quarentena_fila")


def daily_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily events, revenue, items and distinct buyers per category."""
    return daily.daily_category_sales(_events(spark, root))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales by local weekday and hour (UTC-03:00)."""
    return daily.hourly_sales_profile(_events(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of the day's revenue."""
    return daily.category_revenue_share(_events(spark, root))


def day_over_day_growth(spark: SparkSession, root: str) -> DataFrame:
    """Daily category revenue against the previous calendar day."""
    return daily.day_over_day_growth(_events(spark, root))


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date revenue per category."""
    return daily.running_daily_revenue(_events(spark, root))


def sale_quantity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of units per sale in each category."""
    return daily.sale_quantity_histogram(_events(spark, root))


def channel_sales_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per sales channel."""
    return daily.channel_sales_mix(_events(spark, root, ["canal"]))


def coupon_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales, revenue and average ticket per coupon and category."""
    return daily.coupon_usage_summary(_events(spark, root, ["cupom"]))


def customer_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, spend and items per customer per day."""
    return customers.customer_daily_spend(_events(spark, root))


def top_customers_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k identified customers with the highest spend."""
    return customers.top_customers_revenue(_events(spark, root), k)


def distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct and first-time buyers per day."""
    return customers.distinct_customers_daily(_events(spark, root))


def customer_first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention by week of first purchase."""
    return customers.customer_first_purchase_cohorts(_events(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each category's buyers who bought it again on another day."""
    return customers.repeat_purchase_rate(_events(spark, root))


def customer_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Shopping sessions per customer (30 minutes of inactivity end a session)."""
    return customers.customer_sessions(_events(spark, root), gap_minutes)


def customer_churn_report(spark: SparkSession, root: str) -> DataFrame:
    """Identified customers silent for more than three times their mean gap between purchases."""
    return customers.churn_candidates(_events(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per identified customer."""
    shared_root(spark)
    return customers.rfm_segments(_events(spark, root))


def customer_profile_clean(spark: SparkSession, root: str) -> DataFrame:
    """Standardised customer table with a shared e-mail flag."""
    return customers.customer_profile_clean(load(spark, root, "consumidores"))


def top_products_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The best-selling products of each category by revenue."""
    return products.top_products_per_category(_events(spark, root), load(spark, root, "produtos"), k)


def product_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime sales per product with its catalogue name and category."""
    return products.product_sales_summary(_events(spark, root), load(spark, root, "produtos"))


def price_deviation_report(spark: SparkSession, root: str, limite: float = 0.5) -> DataFrame:
    """Sales whose amount departs from quantity x list price by more than ``limite``."""
    return products.price_deviation_report(_events(spark, root), load(spark, root, "produtos"), limite)


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Weekly paid unit price per category against the products' list prices."""
    return products.category_price_index(_events(spark, root), load(spark, root, "produtos"))


def heavy_hitter_products(spark: SparkSession, root: str, limite: float = 0.01) -> DataFrame:
    """Products holding a large share of a month's sales events."""
    return products.heavy_hitter_products(_events(spark, root), limite)


def product_catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    """Standardised product table with canonical categories."""
    return products.product_catalog_clean(load(spark, root, "produtos"))


def state_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per customer state."""
    return enrich.state_sales_summary(_events(spark, root), load(spark, root, "consumidores"))


def segment_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sales per customer segment and category."""
    return enrich.segment_category_matrix(_events(spark, root), load(spark, root, "consumidores"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and distinct values per day and event column."""
    return quality.null_profile(_events(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Queue lateness per sale day in bands."""
    return quality.late_arrival_report(load(spark, root, "mensagens_venda"))


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Re-reads and producer retries per publish day."""
    return quality.duplicate_message_report(load(spark, root, "mensagens_venda"))


def schema_version_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payload keys per publish day and declared schema version."""
    return quality.schema_version_profile(load(spark, root, "mensagens_venda"))


def queue_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Message, offset, time and key statistics per queue partition."""
    return quality.queue_partition_profile(load(spark, root, "mensagens_venda"))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per day and category."""
    return approx.approx_distinct_customers(_events(spark, root))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of the sale amount per category."""
    return approx.approx_revenue_quantiles(_events(spark, root))


def stratified_revenue_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible 1% sample of sales events per category, weighted for totals."""
    return approx.stratified_sample(_events(spark, root), fraction, seed)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

PARTITION_DATE_KEY_SQL = SALES_EVENTS_SQL + """
SELECT evento_id, strftime(data_venda, '%Y-%m-%d') AS dia, '/lake/eventos/dt=' || strftime(data_venda, '%Y-%m-%d') || '/' AS prefixo
FROM sales
"""

_DT = "CAST(data_venda AS DATE)"
_MONEY_SUM = "CAST(sum(valor_total) AS DECIMAL(18,2))"

QUEUE_EVENT_PARSE_SQL = queue.QUEUE_EVENT_PARSE_SQL
MALFORMED_MESSAGE_QUARANTINE_SQL = queue.MALFORMED_MESSAGE_QUARANTINE_SQL

SALES_WINDOW_AGG_SQL = SALES_EVENTS_SQL + """
SELECT categoria,
       time_bucket(INTERVAL 30 SECOND, data_venda, TIMESTAMP '1970-01-01')                      AS window_start,
       time_bucket(INTERVAL 30 SECOND, data_venda, TIMESTAMP '1970-01-01') + INTERVAL 30 SECOND AS window_end,
       count(*)                                                         AS qtd_eventos,
       CAST(sum(valor_total) AS DOUBLE)                                 AS faturamento,
       CAST(sum(quantidade) AS BIGINT)                                  AS qtd_itens
FROM sales
GROUP BY 1, 2, 3
"""

SLIDING_CATEGORY_WINDOWS_SQL = SALES_EVENTS_SQL + """
, expanded AS (
  SELECT s.*, time_bucket(INTERVAL 1 MINUTE, data_venda, TIMESTAMP '1970-01-01') - to_minutes(k) AS window_start
  FROM sales s, range(5) r(k)
)
SELECT categoria, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS qtd_eventos, CAST(sum(valor_total) AS DOUBLE) AS faturamento,
       CAST(sum(quantidade) AS BIGINT) AS qtd_itens
FROM expanded GROUP BY 1, 2, 3
"""

DAILY_CATEGORY_SALES_SQL = SALES_EVENTS_SQL + f"""
SELECT {_DT} AS dt, categoria, count(*) AS qtd_eventos, {_MONEY_SUM} AS faturamento,
       CAST(sum(quantidade) AS BIGINT) AS qtd_itens, count(DISTINCT cliente_id) AS clientes
FROM sales GROUP BY 1, 2
"""

HOURLY_SALES_PROFILE_SQL = SALES_EVENTS_SQL + f"""
, loc AS (SELECT valor_total, data_venda - INTERVAL 3 HOUR AS t FROM sales)
, h AS (SELECT CAST(isodow(t) AS INTEGER) AS dia_semana, CAST(hour(t) AS INTEGER) AS hora,
               count(*) AS qtd_eventos, {_MONEY_SUM} AS faturamento FROM loc GROUP BY 1, 2)
, d AS (SELECT CAST(isodow(CAST(t AS DATE)) AS INTEGER) AS dia_semana, count(DISTINCT CAST(t AS DATE)) AS n FROM loc GROUP BY 1)
SELECT h.dia_semana, h.hora, h.qtd_eventos, h.faturamento, CAST(h.faturamento AS DOUBLE) / d.n AS media_por_dia
FROM h JOIN d USING (dia_semana)
"""

CATEGORY_REVENUE_SHARE_SQL = SALES_EVENTS_SQL + f"""
, d AS (SELECT {_DT} AS dt, categoria, {_MONEY_SUM} AS faturamento FROM sales GROUP BY 1, 2)
SELECT dt, categoria, faturamento,
       CASE WHEN sum(faturamento) OVER (PARTITION BY dt) <> 0
            THEN CAST(faturamento AS DOUBLE) / CAST(sum(faturamento) OVER (PARTITION BY dt) AS DOUBLE) END AS participacao
FROM d
"""

DAY_OVER_DAY_GROWTH_SQL = SALES_EVENTS_SQL + f"""
, d AS (SELECT categoria, {_DT} AS dt, {_MONEY_SUM} AS faturamento FROM sales WHERE categoria IS NOT NULL GROUP BY 1, 2)
SELECT a.categoria, a.dt, a.faturamento, b.faturamento AS anterior,
       CASE WHEN b.faturamento <> 0 THEN CAST(a.faturamento - b.faturamento AS DOUBLE) / CAST(b.faturamento AS DOUBLE) END AS variacao
FROM d a LEFT JOIN d b ON a.categoria = b.categoria AND b.dt = a.dt - INTERVAL 1 DAY
"""

RUNNING_DAILY_REVENUE_SQL = SALES_EVENTS_SQL + f"""
, d AS (SELECT categoria, {_DT} AS dt, {_MONEY_SUM} AS faturamento FROM sales WHERE categoria IS NOT NULL GROUP BY 1, 2)
SELECT categoria, dt, faturamento,
       CAST(sum(faturamento) OVER (PARTITION BY categoria, date_trunc('month', dt) ORDER BY dt) AS DECIMAL(18,2)) AS acumulado_mes
FROM d
"""

SALE_QUANTITY_HISTOGRAM_SQL = SALES_EVENTS_SQL + """
SELECT categoria, quantidade, count(*) AS eventos,
       count(*) / sum(count(*)) OVER (PARTITION BY categoria) AS fracao
FROM sales GROUP BY 1, 2
"""

CHANNEL_SALES_MIX_SQL = SALES_EVENTS_SQL + f"""
SELECT {_DT} AS dt, NULLIF(lower(regexp_replace(canal, '^\\s+|\\s+$', '', 'g')), '') AS canal,
       count(*) AS eventos, {_MONEY_SUM} AS faturamento
FROM sales GROUP BY 1, 2
"""

COUPON_USAGE_SUMMARY_SQL = SALES_EVENTS_SQL + f"""
, c AS (SELECT *, upper(regexp_replace(cupom, '^\\s+|\\s+$', '', 'g')) AS code FROM sales)
SELECT code AS cupom, categoria, count(*) AS eventos, {_MONEY_SUM} AS faturamento,
       CAST(sum(valor_total) AS DOUBLE) / count(*) AS ticket_medio
FROM c WHERE code IS NOT NULL AND code <> '' GROUP BY 1, 2
"""

CUSTOMER_DAILY_SPEND_SQL = SALES_EVENTS_SQL + f"""
SELECT cliente_id, {_DT} AS dt, count(*) AS compras, {_MONEY_SUM} AS gasto, CAST(sum(quantidade) AS BIGINT) AS itens
FROM sales WHERE cliente_id IS NOT NULL GROUP BY 1, 2
"""

TOP_CUSTOMERS_REVENUE_SQL = SALES_EVENTS_SQL + f"""
, t AS (SELECT cliente_id, {_MONEY_SUM} AS gasto, count(*) AS compras FROM sales
        WHERE cliente_id IS NOT NULL AND cliente_id <> {queue.ANONYMOUS_BUYER} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY gasto DESC, cliente_id) AS INTEGER) AS posicao, cliente_id, gasto, compras
FROM t QUALIFY posicao <= 10
"""

DISTINCT_CUSTOMERS_DAILY_SQL = SALES_EVENTS_SQL + f"""
, p AS (SELECT DISTINCT cliente_id, {_DT} AS dt FROM sales WHERE cliente_id IS NOT NULL)
, f AS (SELECT cliente_id, min(dt) AS first_dt FROM p GROUP BY 1)
SELECT p.dt, count(*) AS clientes, CAST(sum(CASE WHEN p.dt = f.first_dt THEN 1 ELSE 0 END) AS BIGINT) AS novos
FROM p JOIN f USING (cliente_id) GROUP BY 1
"""

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = SALES_EVENTS_SQL + f"""
, w AS (SELECT DISTINCT cliente_id, CAST(date_trunc('week', {_DT}) AS DATE) AS wk FROM sales WHERE cliente_id IS NOT NULL)
, c AS (SELECT cliente_id, min(wk) AS coorte FROM w GROUP BY 1)
, a AS (SELECT coorte, CAST((w.wk - c.coorte) / 7 AS INTEGER) AS semana, count(*) AS ativos FROM w JOIN c USING (cliente_id) GROUP BY 1, 2)
SELECT a.coorte, a.semana, a.ativos, s.tamanho
FROM a JOIN (SELECT coorte, count(*) AS tamanho FROM c GROUP BY 1) s USING (coorte)
"""

REPEAT_PURCHASE_RATE_SQL = SALES_EVENTS_SQL + f"""
, d AS (SELECT categoria, cliente_id, count(DISTINCT {_DT}) AS dias FROM sales
        WHERE cliente_id IS NOT NULL AND categoria IS NOT NULL AND cliente_id <> {queue.ANONYMOUS_BUYER} GROUP BY 1, 2)
SELECT categoria, count(*) AS clientes, count(*) FILTER (WHERE dias >= 2) AS recorrentes,
       count(*) FILTER (WHERE dias >= 2) / count(*) AS taxa
FROM d GROUP BY 1
"""

CUSTOMER_SESSIONS_SQL = SALES_EVENTS_SQL + """
, o AS (SELECT cliente_id, data_venda, valor_total,
               CASE WHEN lag(data_venda) OVER (PARTITION BY cliente_id ORDER BY data_venda) IS NULL
                      OR data_venda - lag(data_venda) OVER (PARTITION BY cliente_id ORDER BY data_venda) >= INTERVAL 30 MINUTE
                    THEN 1 ELSE 0 END AS novo
        FROM sales WHERE cliente_id IS NOT NULL)
, s AS (SELECT *, sum(novo) OVER (PARTITION BY cliente_id ORDER BY data_venda, novo DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT cliente_id, min(data_venda) AS inicio, max(data_venda) + INTERVAL 30 MINUTE AS fim,
       count(*) AS eventos, CAST(sum(valor_total) AS DECIMAL(18,2)) AS gasto
FROM s GROUP BY cliente_id, sid
"""

RFM_SEGMENTS_SQL = SALES_EVENTS_SQL + f"""
, k AS (SELECT * FROM sales WHERE cliente_id IS NOT NULL AND cliente_id <> {queue.ANONYMOUS_BUYER})
, c AS (SELECT cliente_id, CAST((SELECT max({_DT}) FROM k) - max({_DT}) AS INTEGER) AS recencia,
               count(*) AS frequencia, {_MONEY_SUM} AS monetario FROM k GROUP BY 1)
, s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recencia DESC, cliente_id) AS INTEGER) AS r,
                  CAST(ntile(5) OVER (ORDER BY frequencia, cliente_id) AS INTEGER) AS f,
                  CAST(ntile(5) OVER (ORDER BY monetario, cliente_id) AS INTEGER) AS m FROM c)
SELECT cliente_id, recencia, frequencia, monetario, r, f, m, CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm FROM s
"""

CUSTOMER_CHURN_REPORT_SQL = SALES_EVENTS_SQL + f"""
, k AS (SELECT * FROM sales WHERE cliente_id IS NOT NULL AND cliente_id <> {queue.ANONYMOUS_BUYER})
, c AS (SELECT cliente_id, count(*) AS compras, min(data_venda) AS primeira, max(data_venda) AS ultima_compra FROM k GROUP BY 1)
, g AS (SELECT cliente_id, compras, ultima_compra,
               (epoch_us(ultima_compra) - epoch_us(primeira)) / 1e6 / (compras - 1) / 86400.0 AS intervalo_medio_dias,
               (epoch_us((SELECT max(data_venda) FROM k)) - epoch_us(ultima_compra)) / 1e6 / 86400.0 AS dias_sem_compra
        FROM c WHERE compras >= 2)
SELECT * FROM g WHERE intervalo_medio_dias > 0 AND dias_sem_compra > 3 * intervalo_medio_dias
"""

CUSTOMER_PROFILE_CLEAN_SQL = """
, c AS (SELECT cliente_id, regexp_replace(regexp_replace(nome, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS nome,
               lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email,
               upper(regexp_replace(uf, '^\\s+|\\s+$', '', 'g')) AS uf, segmento FROM consumidores)
SELECT cliente_id, nome, email, uf, segmento,
       CASE WHEN email IS NOT NULL THEN count(*) OVER (PARTITION BY email) > 1 END AS email_compartilhado
FROM c
""".replace(", c AS", "WITH c AS", 1)

TOP_PRODUCTS_PER_CATEGORY_SQL = SALES_EVENTS_SQL + f"""
, t AS (SELECT categoria, produto_id, {_MONEY_SUM} AS faturamento, CAST(sum(quantidade) AS BIGINT) AS itens
        FROM sales WHERE categoria IS NOT NULL AND produto_id IS NOT NULL GROUP BY 1, 2)
, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY categoria ORDER BY faturamento DESC, produto_id) AS INTEGER) AS posicao FROM t)
SELECT r.categoria, r.posicao, r.produto_id, p.nome, r.faturamento, r.itens
FROM r LEFT JOIN produtos p USING (produto_id) WHERE posicao <= 5
"""

PRODUCT_SALES_SUMMARY_SQL = SALES_EVENTS_SQL + f"""
, t AS (SELECT produto_id, count(*) AS eventos, CAST(sum(quantidade) AS BIGINT) AS itens, {_MONEY_SUM} AS faturamento,
               min(data_venda) AS primeira_venda, max(data_venda) AS ultima_venda
        FROM sales WHERE produto_id IS NOT NULL GROUP BY 1)
SELECT t.produto_id, p.nome, p.categoria AS categoria_cadastro, eventos, itens, faturamento, primeira_venda, ultima_venda
FROM t LEFT JOIN produtos p USING (produto_id)
"""

PRICE_DEVIATION_REPORT_SQL = SALES_EVENTS_SQL + """
SELECT s.evento_id, s.produto_id, s.quantidade, s.valor_total, p.preco_lista,
       CAST(s.valor_total AS DOUBLE) / (s.quantidade * CAST(p.preco_lista AS DOUBLE)) - 1 AS desvio
FROM sales s JOIN produtos p USING (produto_id)
WHERE s.quantidade > 0 AND p.preco_lista > 0
  AND abs(s.valor_total - s.quantidade * p.preco_lista) > 0.5 * (s.quantidade * p.preco_lista)
"""

CATEGORY_PRICE_INDEX_SQL = SALES_EVENTS_SQL + f"""
, s AS (SELECT categoria, CAST(date_trunc('week', {_DT}) AS DATE) AS semana, valor_total, quantidade, p.preco_lista
        FROM sales LEFT JOIN (SELECT produto_id, preco_lista FROM produtos WHERE preco_lista > 0) p USING (produto_id)
        WHERE quantidade > 0)
SELECT categoria, semana, CAST(sum(quantidade) AS BIGINT) AS itens, CAST(sum(valor_total) AS DECIMAL(18,2)) AS faturamento,
       CAST(sum(valor_total) AS DOUBLE) / sum(quantidade) AS preco_medio_pago,
       CAST(sum(valor_total) FILTER (WHERE preco_lista IS NOT NULL) AS DOUBLE)
         / CAST(sum(quantidade * preco_lista) FILTER (WHERE preco_lista IS NOT NULL) AS DOUBLE) AS indice_preco
FROM s GROUP BY 1, 2
"""

HEAVY_HITTER_PRODUCTS_SQL = SALES_EVENTS_SQL + f"""
, c AS (SELECT CAST(date_trunc('month', {_DT}) AS DATE) AS mes, produto_id, count(*) AS eventos_aprox
        FROM sales WHERE produto_id IS NOT NULL GROUP BY 1, 2)
SELECT mes, produto_id, eventos_aprox FROM c
QUALIFY eventos_aprox >= 0.01 * sum(eventos_aprox) OVER (PARTITION BY mes)
"""

PRODUCT_CATALOG_CLEAN_SQL = f"""
WITH p AS (SELECT *, regexp_replace(nfc_normalize(categoria), '^\\s+|\\s+$', '', 'g') AS c FROM produtos)
SELECT produto_id, regexp_replace(regexp_replace(nome, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS nome,
       {canonical_category_sql("c")} AS categoria, preco_lista, ativo, preco_lista IS NULL AS sem_preco
FROM p
"""

STATE_SALES_SUMMARY_SQL = SALES_EVENTS_SQL + f"""
SELECT CAST(date_trunc('month', {_DT}) AS DATE) AS mes, upper(regexp_replace(c.uf, '^\\s+|\\s+$', '', 'g')) AS uf,
       count(*) AS eventos, {_MONEY_SUM} AS faturamento, count(DISTINCT s.cliente_id) AS clientes
FROM sales s LEFT JOIN consumidores c USING (cliente_id) GROUP BY 1, 2
"""

SEGMENT_CATEGORY_MATRIX_SQL = SALES_EVENTS_SQL + f"""
SELECT c.segmento, s.categoria, count(*) AS eventos, {_MONEY_SUM} AS faturamento,
       CAST(sum(quantidade) AS BIGINT) AS itens, CAST(sum(valor_total) AS DOUBLE) / count(*) AS ticket_medio
FROM sales s LEFT JOIN consumidores c USING (cliente_id) GROUP BY 1, 2
"""

NULL_PROFILE_SQL = SALES_EVENTS_SQL + f"""
, u AS (
  SELECT {_DT} AS dt, coluna, valor FROM (
    SELECT data_venda, CAST(evento_id AS VARCHAR) AS evento_id, CAST(cliente_id AS VARCHAR) AS cliente_id,
           CAST(produto_id AS VARCHAR) AS produto_id, categoria, CAST(quantidade AS VARCHAR) AS quantidade,
           CAST(valor_total AS VARCHAR) AS valor_total, CAST(epoch_us(data_venda) AS VARCHAR) AS data_venda_us
    FROM sales)
  UNPIVOT INCLUDE NULLS (valor FOR coluna IN (evento_id, cliente_id, produto_id, categoria, quantidade, valor_total, data_venda_us))
)
SELECT dt, CASE WHEN coluna = 'data_venda_us' THEN 'data_venda' ELSE coluna END AS coluna,
       count(*) AS linhas, count(*) FILTER (WHERE valor IS NULL) AS nulos, count(DISTINCT valor) AS distintos
FROM u GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = SALES_EVENTS_SQL + f"""
, v AS (SELECT DISTINCT ON (deslocamento) deslocamento, data_venda, epoch_us(publicado_em) - epoch_us(data_venda) AS d FROM valid)
SELECT {_DT} AS dt, count(*) AS mensagens,
       count(*) FILTER (WHERE d < 0) AS negativos,
       count(*) FILTER (WHERE d >= 0 AND d <= 30000000) AS ate_30s,
       count(*) FILTER (WHERE d > 30000000 AND d <= 3600000000) AS ate_1h,
       count(*) FILTER (WHERE d > 3600000000) AS acima_1h,
       max(d) / 1e6 AS atraso_max_s
FROM v GROUP BY 1
"""

DUPLICATE_MESSAGE_REPORT_SQL = SALES_EVENTS_SQL + """
, raw AS (SELECT CAST(publicado_em AS DATE) AS dia, count(*) AS linhas, count(DISTINCT deslocamento) AS deslocamentos FROM msg GROUP BY 1)
, v AS (SELECT DISTINCT ON (deslocamento) deslocamento, evento_id, publicado_em FROM valid)
, r AS (SELECT CAST(publicado_em AS DATE) AS dia,
               row_number() OVER (PARTITION BY evento_id ORDER BY deslocamento) > 1 AS retry,
               (epoch_us(publicado_em) - epoch_us(first_value(publicado_em) OVER (PARTITION BY evento_id ORDER BY deslocamento))) / 1e6 AS gap
        FROM v)
, p AS (SELECT dia, count(*) AS validas, count(*) FILTER (WHERE retry) AS reenvios, max(gap) FILTER (WHERE retry) AS atraso_reenvio_max_s FROM r GROUP BY 1)
SELECT raw.dia, linhas, deslocamentos, linhas - deslocamentos AS releituras,
       coalesce(validas, 0) AS validas, coalesce(reenvios, 0) AS reenvios, atraso_reenvio_max_s
FROM raw LEFT JOIN p USING (dia)
"""

SCHEMA_VERSION_PROFILE_SQL = SALES_EVENTS_SQL + """
, o AS (SELECT CAST(publicado_em AS DATE) AS dia,
               list_filter(cabecalhos, lambda h: h.chave = 'versao_esquema')[1].valor AS versao,
               unnest(json_keys(j)) AS campo
        FROM msg WHERE j IS NOT NULL)
SELECT dia, versao, campo, count(*) AS mensagens FROM o GROUP BY 1, 2, 3
"""

QUEUE_PARTITION_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT ON (deslocamento) deslocamento, particao, chave, carga IS NULL AS tomb FROM mensagens_venda)
, raw AS (SELECT particao, count(*) AS linhas, min(make_timestamp(epoch_us(publicado_em))) AS primeira_publicacao,
                 max(make_timestamp(epoch_us(publicado_em))) AS ultima_publicacao FROM mensagens_venda GROUP BY 1)
SELECT particao, linhas, count(*) AS mensagens, min(deslocamento) AS deslocamento_min, max(deslocamento) AS deslocamento_max,
       primeira_publicacao, ultima_publicacao,
       count(*) FILTER (WHERE chave IS NULL) AS chaves_nulas, count(DISTINCT chave) AS chaves_distintas,
       count(*) FILTER (WHERE tomb) AS tombstones
FROM o JOIN raw USING (particao) GROUP BY particao, linhas, primeira_publicacao, ultima_publicacao
"""



def customer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means segments of identified customers by recency, frequency and spend."""
    from saleslake.operators import models

    shared_root(spark)
    return models.kmeans_segments(_events(spark, root))


def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue forecast per category for 2024-03-18 to 2024-03-31 from the earlier history."""
    from saleslake.operators import models

    return models.revenue_forecast(_events(spark, root))


def repeat_buyer_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each odd-id identified customer buys again from 2024-03-18 on."""
    from saleslake.operators import models

    return models.repeat_buyer_propensity(_events(spark, root), load(spark, root, "consumidores"))


def sales_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each sale's price, quantity and hour are for its product and customer."""
    from saleslake.operators import models

    return models.anomaly_scores(_events(spark, root), load(spark, root, "produtos"))
