"""Inventory documents flattened to instance entries; edge cases built by the test (made-up accounts and ids)."""

import datetime as dt

from saleslake.operators import inventory as inv
from saleslake.sources.inventory import flatten_instances

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

DOCS = [
    (1, '{"Reservations":[{"Instances":[{"InstanceId":"i-1","InstanceType":"m1","State":{"Code":16,"Name":"running"}},'
        '{"InstanceId":"i-1","InstanceType":"m2","State":{"Name":"stopped"}}]}]}'),
    (2, "{}"),
    (3, '{"Reservations":[]}'),
    (4, '{"Reservations":[{"Instances":[]}]}'),
    (5, '{"Reservations":[{"Instances":[{"InstanceId":"i-2"}, {"instanceid":"i-3","State":{"Name":null}}]}]}'),
    (6, '{"Reservations":[{"Instances":[{"InstanceId":"i-4","State":{"Name":"running"}}'),
    (7, '{"Reservations":[{"Instances":[{"InstanceId":"i-1","InstanceType":"m1","State":{"Name":"stopped"}}]}]}'),
]


def snapshots(spark):
    rows = [(cid, "123456789012", "sa-east-1", T0 + dt.timedelta(hours=cid), doc) for cid, doc in DOCS]
    return spark.createDataFrame(rows, "coleta_id long, conta string, regiao string, coletado_em timestamp, documento string")


def test_flatten_edges(spark):
    rows = sorted(((r.coleta_id, r.id, r.tipo, r.estado) for r in flatten_instances(snapshots(spark)).collect()), key=str)
    assert rows == sorted(
        [
            (1, "i-1", "m1", "running"),
            (1, "i-1", "m2", "stopped"),
            (5, None, None, None),
            (5, "i-2", None, None),
            (7, "i-1", "m1", "stopped"),
        ],
        key=str,
    )


def test_latest_state_and_changes(spark):
    entries = flatten_instances(snapshots(spark))
    latest = {r.id: r for r in inv.instance_latest_state(entries).collect()}
    assert set(latest) == {"i-1", "i-2"}
    assert (latest["i-1"].coleta_id, latest["i-1"].estado, latest["i-1"].coletas) == (7, "stopped", 2)
    changes = [(r.id, r.coleta_id, r.de, r.para) for r in inv.instance_state_changes(entries).collect()]
    # snapshot 1 disagrees with itself: the greatest state ("stopped") stands for it, so nothing changes
    assert changes == []
    running = {(r.conta, r.dia): (r.coletas, r.em_execucao) for r in inv.account_daily_running_instances(snapshots(spark), entries).collect()}
    assert running == {("123456789012", dt.date(2024, 1, 1)): (7, 1)}


def test_overlapping_and_open_runs(spark):
    """Made-up snapshots: a run over midnight, one that never ends, a restart at the instant another run ends."""
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    taken = [(1, at(1, 6)), (2, at(1, 20)), (3, at(2, 2)), (4, at(2, 5)), (5, at(4, 12))]
    seen = [(1, "a", "running"), (2, "b", "running"), (3, "a", "stopped"), (3, "c", "running"), (4, "b", "stopped"), (4, "c", "terminated")]
    times = dict(taken)
    snaps = spark.createDataFrame([("x", i, t) for i, t in taken], "conta string, coleta_id long, coletado_em timestamp")
    entries = spark.createDataFrame([("x", i, times[i], name, state) for i, name, state in seen], "conta string, coleta_id long, coletado_em timestamp, id string, estado string")
    got = {r.dia.day: (r.pico, r.pico_em and r.pico_em.replace(tzinfo=dt.timezone.utc), r.horas) for r in inv.account_concurrent_instances(snaps, entries).collect()}
    # Two run from 20:00 on the first day until 05:00 on the second: a's place is taken by c at 02:00.
    assert got == {1: (2, at(1, 20), 22.0), 2: (2, at(2, 0), 10.0), 3: (0, None, 0.0), 4: (0, None, 0.0)}
    still = inv.account_concurrent_instances(snaps, entries.where("coleta_id < 3")).collect()
    assert {r.dia.day: (r.pico, r.horas) for r in still} == {1: (2, 22.0), 2: (2, 48.0), 3: (2, 48.0), 4: (2, 24.0)}
