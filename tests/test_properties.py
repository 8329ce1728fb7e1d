"""Randomised properties of the change-log merge."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lamina.operators.changes import delete_first_then_status, latest_state
from lamina.sources.tables import WAYBILL_ENVELOPE

FIELDS = [f.name for f in WAYBILL_ENVELOPE["after"].dataType.fields]

record = st.tuples(st.sampled_from(["c", "u", "d"]), st.integers(1, 4),
                   st.sampled_from(["60010", "60020", "60030", "60080"]), st.integers(0, 6))


def envelope(op, key, status, ts):
    image = dict.fromkeys(FIELDS)
    image.update(id=key, status=status)
    return (op, image if op != "c" else None, None if op == "d" else image, ts, "2024-03-01")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(record, min_size=1, max_size=12), data=st.data())
def test_winner_ignores_arrival_order_and_replays(spark, records, data):
    rows = [envelope(*r) for r in records]
    arrived = data.draw(st.permutations(rows + data.draw(st.lists(st.sampled_from(rows), max_size=4))))
    a = latest_state(spark.createDataFrame(rows, WAYBILL_ENVELOPE), delete_first_then_status(), key_name="k")
    b = latest_state(spark.createDataFrame(list(arrived), WAYBILL_ENVELOPE), delete_first_then_status(), key_name="k")
    pick = lambda df: sorted((r["k"], r["op"], r["ts"], r["after"]["status"] if r["after"] else None)
                             for r in df.collect())
    assert pick(a) == pick(b)
    # the winner is a record with the greatest ts of its key
    for k, op, ts, _ in pick(a):
        assert ts == max(r[3] for r in records if r[1] == k)
