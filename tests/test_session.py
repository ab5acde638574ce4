"""The shared folder comes from the session's checkpoint setting; materialized data reads back whole."""

from saleslake.session import materialize, run_folder, shared_root


def test_shared_root_uses_the_configured_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_keeps_every_row(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS k")
    written = materialize(df)
    assert written.count() == 1000 and written.groupBy("k").count().count() == 7
    assert "LogicalRDD" in written._jdf.queryExecution().optimizedPlan().toString()


def test_shared_root_is_chosen_where_none_is_set(tmp_path):
    """A process of its own, since a session keeps the folder it once had."""
    import os
    import subprocess
    import sys

    code = (
        "from saleslake.session import local_session, materialize, write_shared\n"
        "spark = local_session(2)\n"
        "print('rows', materialize(spark.range(5)).count(), write_shared(spark.range(7), 'x').count())\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-c", code], cwd=tmp_path, env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=120
    )
    assert "rows 5 7" in done.stdout, done.stderr[-500:]
