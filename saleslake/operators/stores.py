"""Reports that use the store exports, alone or together with the queue.

Sales from the queue carry ``fonte = 'fila'`` and clean store sales
``fonte = 'loja'``; their id spaces never meet, so combining them is a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.calendar import utc_date
from saleslake.functions.numbers import MONEY
from saleslake.functions.text import canonical_category, is_json_object
from saleslake.operators.daily import revenue, with_day
from saleslake.sources import exports
from saleslake.sources.queue import EVENT_COLUMNS, json_string


def tagged(sales: DataFrame, fonte: str) -> DataFrame:
    return sales.select(*EVENT_COLUMNS, F.lit(fonte).alias("fonte"))


def store_daily_sales(clean: DataFrame) -> DataFrame:
    """Daily events, revenue and buyers per store (from the file a sale was taken from)."""
    return (
        with_day(clean.withColumn("loja", exports.store_of(F.col("arquivo"))))
        .groupBy("loja", "dt")
        .agg(F.count(F.lit(1)).alias("eventos"), revenue().alias("faturamento"), F.countDistinct("cliente_id").alias("clientes"))
    )


def export_file_audit(lines: DataFrame) -> DataFrame:
    """Per export file: loads, header check, data, corrupt, rejected and repeated lines.

    Lines are the distinct (linha, texto) pairs of a file; a file loaded twice
    counts its lines once.
    """
    loads = lines.groupBy("arquivo").agg(
        F.count(F.when(F.col("linha") == 1, 1)).alias("cargas"),
        F.min(F.when(F.col("linha") == 1, exports.clean_line(F.col("texto")) == F.lit(exports.HEADER))).alias("cabecalho_ok"),
    )
    distinct_lines = lines.select("arquivo", "linha", "texto").distinct()
    typed = exports.typed_lines(exports.split_lines(distinct_lines, keep=("arquivo", "linha", "texto")))
    # Lines with equal text in one file: all but the first are repeats.  An
    # aggregate per (file, text) counts them without ordering the lines.
    per_text = typed.groupBy("arquivo", "texto").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("registro_corrompido").isNotNull(), 1)).alias("_corrupt"),
        F.count(F.when(F.col("motivo").isNotNull() & F.col("registro_corrompido").isNull(), 1)).alias("_rejected"),
    )
    per_file = per_text.groupBy("arquivo").agg(
        F.sum("_n").alias("dados"),
        F.sum("_corrupt").alias("corrompidas"),
        F.sum("_rejected").alias("rejeitadas"),
        F.sum(F.col("_n") - 1).alias("repetidas"),
    )
    zero = F.lit(0).cast("bigint")
    return loads.join(per_file, "arquivo", "left").select(
        "arquivo",
        "cargas",
        "cabecalho_ok",
        F.coalesce(F.col("dados").cast("bigint"), zero).alias("dados"),
        F.coalesce(F.col("corrompidas").cast("bigint"), zero).alias("corrompidas"),
        F.coalesce(F.col("rejeitadas").cast("bigint"), zero).alias("rejeitadas"),
        F.coalesce(F.col("repetidas").cast("bigint"), zero).alias("repetidas"),
    )


def customer_360(customers: DataFrame, online: DataFrame, store: DataFrame) -> DataFrame:
    """One row per customer with online and store purchases, first and last purchase and favourite category.

    Sales are reduced to one row per customer (and per customer and category
    for the favourite) before joining the customer table.
    """
    both = tagged(online, "fila").unionByName(tagged(store, "loja")).where(F.col("cliente_id").isNotNull())
    online_sale = F.col("fonte") == "fila"
    # One pass over the sales: totals per (customer, category), then per customer.
    per_pair = both.groupBy("cliente_id", "categoria").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(online_sale, 1)).alias("_nf"),
        F.sum(F.when(online_sale, F.col("valor_total"))).alias("_gf"),
        F.count(F.when(~online_sale, 1)).alias("_nl"),
        F.sum(F.when(~online_sale, F.col("valor_total"))).alias("_gl"),
        F.min("data_venda").alias("_first"),
        F.max("data_venda").alias("_last"),
    )
    # Most sales first, then the smallest name: the minimum of (-count, name) over named categories.
    favourite = F.min(F.when(F.col("categoria").isNotNull(), F.struct((-F.col("_n")).alias("k"), F.col("categoria").alias("c"))))
    per_customer = per_pair.groupBy("cliente_id").agg(
        F.sum("_nf").alias("compras_fila"),
        F.sum("_gf").alias("_gf"),
        F.sum("_nl").alias("compras_loja"),
        F.sum("_gl").alias("_gl"),
        F.min("_first").alias("primeira_compra"),
        F.max("_last").alias("ultima_compra"),
        favourite["c"].alias("categoria_favorita"),
    )
    zero = F.lit(0).cast("bigint")
    money_zero = F.lit(0).cast(MONEY)
    return (
        customers.select("cliente_id", "nome")
        .join(per_customer, "cliente_id", "left")
        .select(
            "cliente_id",
            "nome",
            F.coalesce(F.col("compras_fila").cast("bigint"), zero).alias("compras_fila"),
            F.coalesce(F.col("_gf").cast(MONEY), money_zero).alias("gasto_fila"),
            F.coalesce(F.col("compras_loja").cast("bigint"), zero).alias("compras_loja"),
            F.coalesce(F.col("_gl").cast(MONEY), money_zero).alias("gasto_loja"),
            "primeira_compra",
            "ultima_compra",
            "categoria_favorita",
        )
    )


def category_name_variants(msgs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every raw category spelling in the queue and the exports, with canonical name and counts."""
    v = F.when(is_json_object("carga"), F.try_parse_json("carga"))
    is_object = v.isNotNull() & F.col("carga").rlike(r"^\s*\{")
    queue_raw = (
        msgs.withColumn("_v", v)
        .where(is_object)
        .select(json_string(F.col("_v"), "categoria").alias("bruto"), F.lit(1).alias("_fila"), F.lit(0).alias("_loja"))
    )
    store_raw = (
        exports.split_lines(lines)
        .where(F.col("registro_corrompido").isNull())
        .select(F.col("categoria").alias("bruto"), F.lit(0).alias("_fila"), F.lit(1).alias("_loja"))
    )
    return (
        queue_raw.unionByName(store_raw)
        .where(F.col("bruto").isNotNull())
        .groupBy("bruto")
        .agg(F.sum("_fila").cast("bigint").alias("na_fila"), F.sum("_loja").cast("bigint").alias("na_loja"))
        .select("bruto", canonical_category(F.col("bruto"), keep_unmatched=False).alias("canonica"), "na_fila", "na_loja")
    )


def daily_segment_summary(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean store sales summarised per UTC day, customer segment and category.

    Sales are first reduced per (day, customer, product, category), so the
    anonymous buyer reaches the customer join as one row per combination.
    """
    pre = (
        clean.withColumn("data_venda", utc_date("data_venda"))
        .groupBy("data_venda", "cliente_id", "produto_id", "categoria")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("valor_total").alias("_rev"), F.sum("quantidade").alias("_items"))
    )
    seg = customers.select("cliente_id", "segmento")
    known = products.select("produto_id", F.lit(True).alias("_known"))
    joined = pre.join(seg, "cliente_id", "left").join(known, "produto_id", "left")
    return (
        joined.withColumn("_produto_conhecido", F.coalesce(F.col("_known"), F.lit(False)))
        .groupBy(F.col("data_venda").alias("dt"), "segmento", "categoria")
        .agg(
            F.sum("_n").cast("bigint").alias("qtd_eventos"),
            F.sum("_rev").cast(MONEY).alias("faturamento"),
            F.sum("_items").cast("bigint").alias("qtd_itens"),
            F.sum(F.when(~F.col("_produto_conhecido"), F.col("_n")).otherwise(0)).cast("bigint").alias("produtos_sem_cadastro"),
        )
    )


def store_late_rows(clean: DataFrame, offset_minutes: int = -180) -> DataFrame:
    """Per store and local sale day: sales first exported in a later day's file, and how many days late.

    A store's file ``vendas_<day>.csv`` should hold that day's sales; a sale
    whose first source file is dated after its local sale date reached the
    export late.
    """
    file_day = F.to_date(F.regexp_extract(F.col("arquivo"), r"vendas_(\d{4}-\d{2}-\d{2})\.csv", 1), "yyyy-MM-dd")
    sale_day = utc_date("data_venda", offset_minutes)
    lag = F.datediff(F.col("_file_day"), F.col("dia"))
    return (
        clean.select(exports.store_of(F.col("arquivo")).alias("loja"), sale_day.alias("dia"), file_day.alias("_file_day"))
        .withColumn("_lag", lag)
        .groupBy("loja", "dia")
        .agg(
            F.count(F.lit(1)).alias("vendas"),
            F.count(F.when(F.col("_lag") > 0, 1)).alias("atrasadas"),
            F.max(F.when(F.col("_lag") > 0, F.col("_lag"))).alias("atraso_max_dias"),
        )
    )
