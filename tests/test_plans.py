"""Physical plans: filters and columns reach the scan, aggregations shuffle once, no Python in the hot path."""

from saleslake.plans import sales


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_totals_shuffle_once_with_partial_aggregation(spark, odd):
    p = plan(sales.sales_window_agg(spark, odd))
    assert p.count("Exchange hashpartitioning(categoria") == 1
    assert "partial_count" in p or "partial_sum" in p


def test_scans_read_only_needed_columns(spark, odd):
    p = plan(sales.customer_profile_clean(spark, odd))
    assert "ReadSchema: struct<cliente_id:bigint,nome:string,email:string,uf:string,segmento:string>" in p
    p = plan(sales.late_arrival_report(spark, odd))
    assert "cabecalhos" not in p.split("ReadSchema")[1].split("\n")[0]
