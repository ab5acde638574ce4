"""Batch ETL of the store exports and catalog table jobs.

``store_export_etl`` is the unattended pipeline: ingest raw export lines,
treat them (rejects go to a quarantine with their reason), integrate with the
customer and product tables and write the daily summary table partitioned by
``dt``.  Writing with dynamic partition overwrite makes a rerun replace exactly
the days it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import stores
from saleslake.plans.tables import load
from saleslake.session import run_folder
from saleslake.sources import catalog, exports, lake


def run_store_export_etl(lines: DataFrame, customers: DataFrame, products: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Run the pipeline on the given inputs; returns the target table read back."""
    spark = lines.sparkSession
    clean, rejected = exports.treat(lines, both=True)
    exports.write_rejected(rejected, quarantine)
    summary = stores.daily_segment_summary(clean, customers, products)
    lake.write_partitioned(summary, target, mode="overwrite")
    return lake.read_lake(spark, target)


def store_export_etl(spark: SparkSession, root: str) -> DataFrame:
    """Daily store sales per segment and category, written as a table partitioned by dt; read back."""
    target, quarantine = run_folder(spark, "resumo_lojas"), run_folder(spark, "quarentena_lojas")
    args = (load(spark, root, "exportacao_vendas"), load(spark, root, "consumidores"), load(spark, root, "produtos"))
    return run_store_export_etl(*args, target, quarantine).select(
        "dt", "segmento", "categoria", "qtd_eventos", "faturamento", "qtd_itens", "produtos_sem_cadastro"
    )


def table_insert(spark: SparkSession, root: str) -> DataFrame:
    """An empty catalog table shaped like consumidores, with all of consumidores inserted twice by position."""
    customers = load(spark, root, "consumidores")
    name = catalog.unique_name("etl", "consumidores")
    catalog.table_create(spark, name, customers.schema)
    catalog.table_insert(spark, name, customers)
    catalog.table_insert(spark, name, customers)
    return catalog.table_select_all(spark, name)


def table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Create a catalog table, fill it with produtos, read it back sorted by id, then drop it with its files."""
    products = load(spark, root, "produtos")
    name = catalog.unique_name("etl", "produtos")
    return catalog.table_lifecycle(spark, name, products, ["produto_id"], run_folder(spark, "ciclo"))


# DuckDB statement of the lifecycle's result: produtos as stored.
TABLE_LIFECYCLE_SQL = """
SELECT produto_id, nome, categoria, preco_lista, ativo, make_timestamp(epoch_us(atualizado_em)) AS atualizado_em FROM produtos
"""
