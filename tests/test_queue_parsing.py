"""Payload parsing and validation on constructed messages, including malformed ones.

All payloads below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from saleslake.sources import queue

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def messages(spark, payloads):
    rows = [(i + 1, 0, None, p, T0, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, queue.MESSAGE_SCHEMA)


def parsed(spark, payloads):
    return {r["deslocamento"]: r for r in queue.parse_messages(messages(spark, payloads)).collect()}


def test_reasons_in_order(spark):
    rows = parsed(
        spark,
        [
            None,
            '{"evento_id": 1, "valor_total": 2',  # truncated
            "[1, 2]",
            "",
            '{"valor_total": 1, "data_venda": "2024-01-01T00:00:00Z"}',
            '{"evento_id": "12a", "valor_total": 1, "data_venda": "2024-01-01T00:00:00Z"}',
            '{"evento_id": 1.5, "valor_total": 1, "data_venda": "2024-01-01T00:00:00Z"}',
            '{"evento_id": 7, "valor_total": "n/a", "data_venda": "2024-01-01T00:00:00Z"}',
            '{"evento_id": 7, "data_venda": "2024-01-01T00:00:00Z"}',
            '{"evento_id": 7, "valor_total": 1, "data_venda": "99/99/9999 99:99"}',
            '{"evento_id": 7, "valor_total": 1, "data_venda": "2024-02-30T00:00:00Z"}',
            '{"evento_id": 7, "valor_total": 1, "data_venda": null}',
            '{"evento_id": 7, "valor_total": 1, "data_venda": "2024-01-01T00:00:00"}',
        ],
    )
    reasons = [rows[i]["motivo"] for i in range(1, 14)]
    assert reasons == [
        "nulo",
        "json_invalido",
        "json_invalido",
        "json_invalido",
        "evento_id",
        "evento_id",
        "evento_id",
        "valor_total",
        "valor_total",
        "data_venda",
        "data_venda",
        "data_venda",
        "data_venda",
    ]


def test_field_formats(spark):
    rows = parsed(
        spark,
        [
            '{"evento_id": "42", "cliente_id": "9", "produto_id": 7891000000001, "categoria": "  ELETRÔNICOS ",'
            ' "quantidade": "3", "valor_total": "1.234,56", "data_venda": "2024-01-01T02:00:00.500-03:00"}',
            '{"evento_id": 43, "cliente_id": null, "categoria": "", "quantidade": 2.5,'
            ' "valor_total": 61.55, "data_venda": 1704067200000}',
            '{"evento_id": 44, "categoria": "Vestua\\u0301rio", "valor_total": "12,5", "data_venda": "2024-01-01 10:00:00"}',
            '{"evento_id": 45, "categoria": "Outra Coisa", "valor_total": "99.999", "data_venda": "2024-01-01T10:00:00Z",'
            ' "extra": {"a": 1}}',
            '{"evento_id": 46, "valor_total": 1, "data_venda": "1704067200000"}',
        ],
    )
    a = rows[1]
    assert (a.evento_id, a.cliente_id, a.produto_id, a.categoria, a.quantidade) == (42, 9, 7891000000001, "Eletrônicos", 3)
    assert a.valor_total == Decimal("1234.56")
    assert a.data_venda.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 5, 0, 0, 500000)
    b = rows[2]
    assert b.cliente_id is None and b.categoria is None and b.quantidade is None
    assert b.valor_total == Decimal("61.55") and b.data_venda.replace(tzinfo=None) == dt.datetime(2024, 1, 1)
    c = rows[3]
    assert c.categoria == "Vestuário" and c.valor_total == Decimal("12.50")
    assert c.data_venda.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 10)
    d = rows[4]
    assert d.categoria == "Outra Coisa" and d.valor_total == Decimal("100.00") and d.motivo is None
    # epoch milliseconds must be a JSON number, not a string of digits
    assert rows[5].motivo == "data_venda"


def test_first_offset_wins_and_copies_collapse(spark):
    payload = '{"evento_id": 1, "valor_total": %s, "data_venda": "2024-01-01T00:00:00Z"}'
    rows = [
        (30, 0, None, payload % "3", T0, None),
        (10, 0, None, payload % "1", T0, None),
        (10, 0, None, payload % "1", T0, None),  # verbatim re-read of offset 10
        (20, 0, None, payload % "2", T0, None),
    ]
    events = queue.sales_events(spark.createDataFrame(rows, queue.MESSAGE_SCHEMA)).collect()
    assert len(events) == 1 and events[0].valor_total == Decimal("1.00")
    valid = queue.valid_messages(spark.createDataFrame(rows, queue.MESSAGE_SCHEMA))
    assert sorted(r.deslocamento for r in valid.collect()) == [10, 20, 30]


def test_schema_version_header(spark):
    df = spark.createDataFrame(
        [
            ([("origem", "x"), ("versao_esquema", "2")],),
            ([],),
            (None,),
            ([("versao_esquema", "1"), ("versao_esquema", "2")],),
        ],
        "h array<struct<chave: string, valor: string>>",
    )
    assert [r[0] for r in df.select(queue.schema_version("h")).collect()] == ["2", None, None, "1"]


def test_no_python_in_parse_plan(spark, odd):
    plan = queue.sales_events(spark.read.parquet(f"{odd}/mensagens_venda.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_parse_matches_sql(spark, odd):
    from tests.oracle import assert_same

    assert_same(queue.sales_events(spark.read.parquet(f"{odd}/mensagens_venda.parquet")), odd, queue.QUEUE_EVENT_PARSE_SQL)
    assert_same(queue.quarantine(spark.read.parquet(f"{odd}/mensagens_venda.parquet")), odd, queue.MALFORMED_MESSAGE_QUARANTINE_SQL)


def test_quarantine_and_valid_offsets_partition_all_offsets(spark, odd):
    msgs = spark.read.parquet(f"{odd}/mensagens_venda.parquet")
    bad = queue.quarantine(msgs).select("deslocamento")
    good = queue.valid_messages(msgs).select("deslocamento")
    assert bad.join(good, "deslocamento").count() == 0
    assert bad.count() + good.count() == msgs.select("deslocamento").distinct().count()
    assert msgs.where(F.col("carga").isNull()).count() > 0


def test_kafka_records_map_to_messages(spark):
    from saleslake.streaming.sources import from_kafka_records

    # A record shaped like Spark's Kafka source output (made up for the test).
    records = spark.createDataFrame(
        [
            (
                b"1000000001",
                b'{"evento_id": 5, "valor_total": 1, "data_venda": "2024-01-01T00:00:00Z"}',
                "vendas",
                3,
                77,
                T0,
                0,
                [("versao_esquema", b"2")],
            )
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>",
    )
    msgs = from_kafka_records(records)
    assert msgs.schema.simpleString() == spark.createDataFrame([], queue.MESSAGE_SCHEMA).schema.simpleString()
    row = queue.sales_events(msgs).first()
    assert row.evento_id == 5
    assert msgs.select(queue.schema_version("cabecalhos")).first()[0] == "2"


def test_empty_input_gives_empty_results(spark):
    from saleslake.operators import customers, daily, windows

    empty = spark.createDataFrame([], queue.MESSAGE_SCHEMA)
    events = queue.sales_events(empty)
    assert events.count() == 0
    assert windows.sales_window_agg(events).count() == 0
    assert daily.daily_category_sales(events).count() == 0
    assert customers.customer_sessions(events).count() == 0
    assert queue.quarantine(empty).count() == 0
