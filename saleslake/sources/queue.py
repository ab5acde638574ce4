"""The sales queue: raw messages, payload parsing and validation, one row per event.

A message (table ``mensagens_venda``) carries a JSON payload ``carga`` with one
sales event.  Producers are inconsistent: ids come as numbers or digit strings,
amounts as numbers, numeric strings or Brazilian-formatted strings, sale times
as ISO-8601 with a zone, as plain UTC text or as epoch milliseconds, category
names in any case, padding or Unicode form.  This module turns that into the
seven typed sales-event columns and says, for every message that cannot be
used, which check it failed.

The seven fields come out of one streaming pass over each payload
(``json_tuple``); ``try_parse_json`` decides whether the payload is a
well-formed object, and a field's JSON type (number or string) is looked up
only for the rare rows whose text alone cannot tell.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.numbers import MONEY, is_digits, parse_amount
from saleslake.functions.text import CANONICAL_CATEGORIES, canonical_category, fold_text, is_json_object

ANONYMOUS_BUYER = 1000000000

MESSAGE_SCHEMA = (
    "deslocamento bigint, particao int, chave string, carga string, publicado_em timestamp, "
    "cabecalhos array<struct<chave: string, valor: string>>"
)

EVENT_COLUMNS = (
    "evento_id",
    "cliente_id",
    "produto_id",
    "categoria",
    "quantidade",
    "valor_total",
    "data_venda",
)

EVENT_SCHEMA = (
    "evento_id bigint, cliente_id bigint, produto_id bigint, categoria string, "
    "quantidade int, valor_total decimal(18,2), data_venda timestamp"
)

# Reasons a message is refused, in the order the checks run.
REASONS = ("nulo", "json_invalido", "evento_id", "valor_total", "data_venda")

_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$"
_PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
_INTEGER = r"^-?\d+$"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Epoch milliseconds accepted as a sale time: years 0001 to 9999.
_MIN_MILLIS, _MAX_MILLIS = -62135596800000, 253402300799999


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The raw queue table (Parquet)."""
    return spark.read.parquet(path)


def json_text(v: Column, field: str) -> Column:
    """A top-level field of a parsed (variant) payload as text; null if absent or null."""
    return F.try_variant_get(v, f"$.{field}", "string")


def json_string(v: Column, field: str) -> Column:
    """A top-level payload field only when it is a JSON string; null otherwise."""
    is_string = F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant")) == F.lit("STRING")
    return F.when(is_string, json_text(v, field))


def _is_json_integer(field: str) -> Column:
    """Whether the payload's field is a JSON integer rather than a string.

    It parses the payload again, so it only appears in branches few rows reach.
    """
    v = F.try_parse_json(F.col("carga"))
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant")).isin(*_INTEGER_TYPES)


def text_int(s: Column, field: str, dtype: str = "bigint") -> Column:
    """An integer field given as a JSON integer or a digit string (``s`` is its text); null otherwise."""
    return F.when(is_digits(s), s.try_cast(dtype)).when(
        s.rlike(r"^-\d+$") & _is_json_integer(field), s.try_cast(dtype)
    )


def text_sale_time(s: Column, field: str = "data_venda") -> Column:
    """Sale time from its text: ISO-8601 with Z or an offset, 'YYYY-MM-DD HH:MM:SS' as UTC, or epoch ms."""
    millis = s.try_cast("bigint")
    return (
        F.when(s.rlike(_ISO_ZONED), s.try_cast("timestamp"))
        .when(s.rlike(_PLAIN_UTC), F.concat(s, F.lit("Z")).try_cast("timestamp"))
        .when(
            s.rlike(_INTEGER) & millis.between(_MIN_MILLIS, _MAX_MILLIS) & _is_json_integer(field),
            F.timestamp_millis(millis),
        )
    )


def schema_version(headers: Column | str = "cabecalhos") -> Column:
    """Value of the first ``versao_esquema`` header, or null."""
    h = F.col(headers) if isinstance(headers, str) else headers
    hit = F.filter(h, lambda x: x["chave"] == F.lit("versao_esquema"))
    return F.try_element_at(hit, F.lit(1))["valor"]


def parse_messages(msgs: DataFrame, extras: Iterable[str] = ()) -> DataFrame:
    """Every message with its typed payload fields and ``motivo``.

    ``motivo`` is null for a valid payload, else the first failing check of
    ``REASONS``.  ``extras`` names further payload fields returned when they
    hold a JSON string (for example ``canal`` or ``cupom``).  Rows are neither
    dropped nor deduplicated here.

    The seven fields are pulled out as text in one streaming pass over the
    JSON (``json_tuple``); ``try_parse_json`` only decides whether the payload
    is a well-formed object.  Checks that need a field's JSON type run only
    for the few rows whose text is ambiguous.
    """
    extras = list(extras)
    raw = {name: F.col(f"_t_{name}") for name in EVENT_COLUMNS}
    texted = msgs.select(
        *msgs.columns,
        F.json_tuple(F.col("carga"), *EVENT_COLUMNS).alias(*[f"_t_{n}" for n in EVENT_COLUMNS]),
    )
    is_object = is_json_object("carga")
    typed = texted.select(
        *msgs.columns,
        text_int(raw["evento_id"], "evento_id").alias("evento_id"),
        text_int(raw["cliente_id"], "cliente_id").alias("cliente_id"),
        text_int(raw["produto_id"], "produto_id").alias("produto_id"),
        canonical_category(raw["categoria"]).alias("categoria"),
        text_int(raw["quantidade"], "quantidade", "int").alias("quantidade"),
        parse_amount(raw["valor_total"]).cast(MONEY).alias("valor_total"),
        text_sale_time(raw["data_venda"]).alias("data_venda"),
        *[json_string(F.try_parse_json(F.col("carga")), name).alias(name) for name in extras],
        is_object.alias("_object"),
    )
    # A second projection, so each parsed field is computed once and only read here.
    motivo = (
        F.when(F.col("carga").isNull(), F.lit("nulo"))
        .when(~F.col("_object"), F.lit("json_invalido"))
        .when(F.col("evento_id").isNull(), F.lit("evento_id"))
        .when(F.col("valor_total").isNull(), F.lit("valor_total"))
        .when(F.col("data_venda").isNull(), F.lit("data_venda"))
    )
    return typed.withColumn("motivo", motivo).drop("_object")


def valid_messages(msgs: DataFrame, extras: Iterable[str] = ()) -> DataFrame:
    """Parsed messages with a valid payload, one row per distinct ``deslocamento``.

    Rows equal in ``deslocamento`` are verbatim re-reads of one message, so the
    dedup keeps any one of them.  Producer retries have their own offsets and
    stay.
    """
    return parse_messages(msgs, extras).where(F.col("motivo").isNull()).dropDuplicates(["deslocamento"])


def first_per_event(valid: DataFrame) -> DataFrame:
    """One row per ``evento_id``: the one with the smallest ``deslocamento``.

    A row_number filter lets Spark apply a partial group limit before the
    shuffle on ``evento_id``, so repeats within a task never cross the network.
    """
    w = Window.partitionBy("evento_id").orderBy(F.col("deslocamento").asc())
    return valid.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def sales_events(msgs: DataFrame, extras: Iterable[str] = (), keep: Iterable[str] = ()) -> DataFrame:
    """The sales events of the queue: one typed row per distinct ``evento_id``.

    Each event is taken from its valid message with the smallest offset.
    ``extras`` adds raw payload fields of that message; ``keep`` keeps message
    columns (for example ``deslocamento`` or ``publicado_em``).
    """
    extras = list(extras)
    parsed = parse_messages(msgs, extras).where(F.col("motivo").isNull())
    chosen = first_per_event(parsed)
    return chosen.select(*EVENT_COLUMNS, *extras, *[k for k in keep if k not in EVENT_COLUMNS])


def quarantine(msgs: DataFrame) -> DataFrame:
    """Messages whose payload is invalid, one per distinct offset, with the reason."""
    return (
        parse_messages(msgs)
        .where(F.col("motivo").isNotNull())
        .select("deslocamento", "particao", "publicado_em", "carga", "motivo")
        .dropDuplicates(["deslocamento"])
    )


def canonical_category_sql(expr: str, keep_unmatched: bool = True) -> str:
    """DuckDB expression of the category rule for an already trimmed, NFC text ``expr``."""
    folded = f"lower(strip_accents({expr}))"
    arms = " ".join(f"WHEN {folded} = '{fold_text(name)}' THEN '{name}'" for name in CANONICAL_CATEGORIES)
    rest = expr if keep_unmatched else "NULL"
    return f"CASE WHEN {expr} = '' THEN NULL {arms} ELSE {rest} END"


# DuckDB statement of the same parsing rules, over a view ``mensagens_venda``.
# Tests compare the Spark jobs with it; every queue report's SQL starts here.
# Times come out as naive UTC timestamps.
SALES_EVENTS_SQL = r"""
WITH msg AS (
  SELECT deslocamento, particao, chave, carga, cabecalhos,
         make_timestamp(epoch_us(publicado_em)) AS publicado_em,
         CASE WHEN json_valid(carga) AND json_type(carga::JSON) = 'OBJECT' THEN carga::JSON END AS j
  FROM mensagens_venda
), fields AS (
  SELECT *,
         json_extract_string(j, '$.evento_id')   AS s_evento,
         json_type(j, '$.evento_id')             AS t_evento,
         json_extract_string(j, '$.cliente_id')  AS s_cliente,
         json_type(j, '$.cliente_id')            AS t_cliente,
         json_extract_string(j, '$.produto_id')  AS s_produto,
         json_type(j, '$.produto_id')            AS t_produto,
         json_extract_string(j, '$.quantidade')  AS s_qtd,
         json_type(j, '$.quantidade')            AS t_qtd,
         json_extract_string(j, '$.valor_total') AS s_valor,
         json_extract_string(j, '$.data_venda')  AS s_venda,
         json_type(j, '$.data_venda')            AS t_venda,
         regexp_replace(nfc_normalize(json_extract_string(j, '$.categoria')), '^\s+|\s+$', '', 'g') AS s_cat,
         CASE WHEN json_type(j, '$.canal') = 'VARCHAR' THEN json_extract_string(j, '$.canal') END AS canal,
         CASE WHEN json_type(j, '$.cupom') = 'VARCHAR' THEN json_extract_string(j, '$.cupom') END AS cupom
  FROM msg
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_evento, '\d+') THEN TRY_CAST(s_evento AS BIGINT)
         WHEN regexp_full_match(s_evento, '-\d+') AND t_evento IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_evento AS BIGINT) END AS evento_id,
    CASE WHEN regexp_full_match(s_cliente, '\d+') THEN TRY_CAST(s_cliente AS BIGINT)
         WHEN regexp_full_match(s_cliente, '-\d+') AND t_cliente IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_cliente AS BIGINT) END AS cliente_id,
    CASE WHEN regexp_full_match(s_produto, '\d+') THEN TRY_CAST(s_produto AS BIGINT)
         WHEN regexp_full_match(s_produto, '-\d+') AND t_produto IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_produto AS BIGINT) END AS produto_id,
    CASE WHEN regexp_full_match(s_qtd, '\d+') THEN TRY_CAST(s_qtd AS INTEGER)
         WHEN regexp_full_match(s_qtd, '-\d+') AND t_qtd IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_qtd AS INTEGER) END AS quantidade,
    CASE WHEN regexp_full_match(s_valor, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(s_valor AS DECIMAL(18,2))
         WHEN regexp_full_match(s_valor, '[+-]?(\d{1,3}(\.\d{3})+|\d+),\d+')
           THEN TRY_CAST(replace(replace(s_valor, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS valor_total,
    CASE WHEN regexp_full_match(s_venda, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)')
           THEN make_timestamp(epoch_us(TRY_CAST(s_venda AS TIMESTAMPTZ)))
         WHEN regexp_full_match(s_venda, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
           THEN make_timestamp(epoch_us(TRY_CAST(s_venda || '+00:00' AS TIMESTAMPTZ)))
         WHEN regexp_full_match(s_venda, '-?\d+') AND t_venda IN ('BIGINT', 'UBIGINT')
           THEN epoch_ms(TRY_CAST(s_venda AS BIGINT)) END AS data_venda,
    """ + canonical_category_sql("s_cat") + r""" AS categoria
  FROM fields
), checked AS (
  SELECT *,
    CASE WHEN carga IS NULL THEN 'nulo'
         WHEN j IS NULL THEN 'json_invalido'
         WHEN evento_id IS NULL THEN 'evento_id'
         WHEN valor_total IS NULL THEN 'valor_total'
         WHEN data_venda IS NULL THEN 'data_venda' END AS motivo
  FROM typed
), valid AS (
  SELECT * FROM checked WHERE motivo IS NULL
), sales AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY evento_id ORDER BY deslocamento) = 1
)
"""

QUEUE_EVENT_PARSE_SQL = SALES_EVENTS_SQL + """
SELECT evento_id, cliente_id, produto_id, categoria, quantidade, valor_total, data_venda FROM sales
"""

MALFORMED_MESSAGE_QUARANTINE_SQL = SALES_EVENTS_SQL + """
SELECT DISTINCT ON (deslocamento) deslocamento, particao, publicado_em, carga, motivo
FROM checked WHERE motivo IS NOT NULL
"""
