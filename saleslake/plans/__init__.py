"""Jobs that read the raw tables under a root folder and return a report.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet file per
table (``mensagens_venda.parquet``, ``produtos.parquet`` and so on).
"""
