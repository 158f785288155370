"""Properties of the type 2 sync on random snapshot sequences (made-up customers)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.model import CUSTOMER
from shelfwise.operators.dimensions import resolve_snapshot, sync_type2

from brute_force import BruteWarehouse

NAMES = st.sampled_from([None, "", "A", "a", "A ", "Ann", "Ann", "Åsa", "Åsa"])
ROW = st.tuples(NAMES, NAMES, NAMES, NAMES)
SNAPSHOT = st.dictionaries(st.integers(min_value=1, max_value=12), ROW, max_size=8)


def _snap_df(spark, snap):
    rows = [(i, *v) for i, v in sorted(snap.items())]
    return spark.createDataFrame(rows, "id bigint, customer_first_name string, customer_middle_name string, "
                                       "customer_last_name string, customer_address string")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SNAPSHOT, min_size=1, max_size=3))
def test_type2_sync_matches_oracle_and_keeps_invariants(spark, snapshots):
    dim = spark.createDataFrame([], CUSTOMER.schema())
    brute = BruteWarehouse()
    for day, snap in enumerate(snapshots, start=1):
        t = dt.datetime(2024, 1, day)
        start = max([r["customer_ky"] for r in brute.dims["customer"]], default=0)
        resolved = resolve_snapshot(_snap_df(spark, snap), CUSTOMER)
        dim = sync_type2(dim, resolved.repartition(day + 1), CUSTOMER, t, start)
        dim = spark.createDataFrame(dim.collect(), CUSTOMER.schema())
        frame = pd.DataFrame(
            [(i, *v, t.date()) for i, v in snap.items()],
            columns=["id", "customer_first_name", "customer_middle_name", "customer_last_name",
                     "customer_address", "snapshot_date"])
        brute.run_dimension(CUSTOMER, frame, t)

        rows = dim.collect()
        got = sorted(tuple(r[c] for c in CUSTOMER.columns) for r in rows)
        want = sorted(tuple(r[c] for c in CUSTOMER.columns) for r in brute.dims["customer"])
        assert got == want
        keys = [r["customer_ky"] for r in rows]
        assert len(keys) == len(set(keys))
        open_rows = {r["customer_id"]: r for r in rows if r["open_close_cd"] == "Y"}
        assert len(open_rows) == sum(1 for r in rows if r["open_close_cd"] == "Y")
        assert set(open_rows) == set(snap)
        for i, values in snap.items():
            assert tuple(open_rows[i][a] for a in CUSTOMER.attribute_columns) == values


DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
WORDS = st.sampled_from(["x", "X", "x ", "y", None])


def _member(parent_ids):
    return st.tuples(WORDS, st.sampled_from(parent_ids))


@st.composite
def _history(draw):
    """Up to three days of small snapshots and purchases (all made up)."""
    snaps = {"countries": [], "regions": [], "stores": [], "categories": [], "subcategories": [],
             "products": [], "customers": []}
    layout = {
        "countries": (range(1, 4), None), "regions": (range(10, 13), [1, 2, 3, 9, None]),
        "stores": (range(100, 103), [10, 11, 12, 99, None]), "categories": (range(1, 3), None),
        "subcategories": (range(20, 23), [1, 2, 8, None]), "products": (range(200, 203), [20, 21, 22, 98, None]),
    }
    days = DAYS[:draw(st.integers(min_value=1, max_value=3))]
    for day in days:
        for table, (ids, parents) in layout.items():
            for i in ids:
                if draw(st.booleans()) or day == days[0]:
                    if parents is None:
                        snaps[table].append((i, draw(WORDS), day))
                    else:
                        desc, parent = draw(_member(parents))
                        snaps[table].append((i, parent, desc, day))
        for c in range(1, 4):
            if draw(st.booleans()):
                snaps["customers"].append((c, draw(WORDS), draw(WORDS), "L", "A", day))
    purchases = []
    for sale in range(1, draw(st.integers(min_value=1, max_value=8)) + 1):
        day = draw(st.sampled_from(days))
        sent = dt.datetime.combine(day, dt.time(2, 0))
        row = (sale, draw(st.sampled_from([100, 101, 102, 77])), draw(st.sampled_from([200, 201, 202, 66])),
               draw(st.sampled_from([1, 2, 3, 5, None])), sent - dt.timedelta(hours=5), 1, Decimal("1.00"), None)
        purchases.append(row + (sent,))
        if draw(st.booleans()):
            purchases.append(row[:5] + (2, Decimal("2.00"), None, sent + dt.timedelta(days=1)))
    return days, snaps, purchases


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_history())
def test_warehouse_runs_match_oracle(spark, history):
    import tempfile

    from shelfwise.model import DIMENSIONS, FACT_COLUMNS
    from shelfwise.plans.warehouse import Sources, Warehouse
    from test_scenarios import PURCHASES, SNAP_SCHEMAS

    days, snaps, purchases = history
    frames = {t: spark.createDataFrame(snaps[t], SNAP_SCHEMAS[t]) for t in SNAP_SCHEMAS}
    sources = Sources(frames, spark.createDataFrame(purchases, PURCHASES))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="shelfwise-prop-")).replay(sources, days)
    brute = BruteWarehouse()
    pframes = {t: f.toPandas() for t, f in frames.items()}
    ppurchases = sources.purchases.toPandas()
    for day in days:
        brute.run(pframes, ppurchases, day)
    for spec in DIMENSIONS:
        got = sorted(tuple(r[c] for c in spec.columns) for r in wh.dimension(days[-1], spec.name).collect())
        want = sorted(tuple(r.get(c) for c in spec.columns) for r in brute.dims[spec.name])
        assert got == want, spec.name
    got = sorted(tuple(r[c] for c in FACT_COLUMNS) for r in wh.fact().collect())
    want = sorted(tuple(r[c] for c in FACT_COLUMNS) for r in brute.fact.values())
    assert got == want
    assert {(r["table_name"], r["id_value"], r["reason"]) for r in wh.held(days[-1]).collect()} == \
        set(brute.held[days[-1]])
