"""Repeated registrations, products bought together, weekly forecasts and migrated sales against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import unicodedata

from pyspark.sql import functions as F

from shelfwise.model import CUSTOMER, FACT_COLUMNS, FACT_SCHEMA, PRODUCT, STORE
from shelfwise.operators.matching import repeated_members
from shelfwise.plans.forecast import forecast_category_demand
from shelfwise.plans.migration import migrate_sales, migration_report
from shelfwise.plans.recommendations import also_bought_products

PEOPLE = "id long, first string, last string, address string"


def plain(text):
    return " ".join(unicodedata.normalize("NFC", (text or "").casefold()).split())


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups_by_all_pairs(people):
    known = [(i, f"{plain(f)} {plain(l)}", plain(a)) for i, f, l, a in people if plain(f) and plain(l) and plain(a)]
    master = {i: i for i, _, _ in known}
    for _ in known:
        for (i, name, home), (j, other, away) in itertools.combinations(known, 2):
            if home == away and one_edit_apart(name, other):
                master[i] = master[j] = min(master[i], master[j])
    return {(i, m, list(master.values()).count(m)) for i, m in master.items() if list(master.values()).count(m) > 1}


def test_repeated_registrations_equal_a_comparison_of_all_pairs(spark):
    # Made-up people: few letters, so that many names are close, and typing differences.
    rng = random.Random(5)
    people = []
    for i in range(70):
        first, last = ("".join(rng.choices("abé", k=rng.randint(1, 3))) for _ in range(2))
        typed = rng.choice([str.upper, lambda t: unicodedata.normalize("NFD", t), lambda t: f"  {t} "])
        people.append((i, typed(first), last, rng.choice(["Elm 1", "elm  1 ", "Oak 2", "Fir 3", "Ash 4"])))
    people += [(100, None, "x", "Elm 1"), (101, " ", "x", "Elm 1"), (102, "ab", "ab", None), (103, "ab", "ab", ""), (104, None, "x", "Elm 1")]
    people += [(110 + n, "mara", "lind" + "o" * n, "Bay 9") for n in (0, 1, 2, 4)]  # a chain, and one beyond it
    people += [(120, "abcd", "x", "Bay 9"), (121, "bcde", "x", "Bay 9"), (122, "ba", "yy", "Bay 9"), (123, "ab", "yy", "Bay 9")]
    got = repeated_members(spark.createDataFrame(people, PEOPLE), "id", "first", "last", "address").collect()
    expected = groups_by_all_pairs(people)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {(110, 110, 3), (112, 110, 3)} <= expected
    assert repeated_members(spark.createDataFrame([], PEOPLE), "id", "first", "last", "address").isEmpty()


def test_products_bought_together(spark):
    rng = random.Random(3)
    sales = [(rng.choice([None, *range(12)]), rng.randint(1, 9), rng.choice([1, 2, 0, -1, None])) for _ in range(150)]
    buyers = {}
    for customer, product, quantity in sales:
        if customer is not None and (quantity or 0) > 0:
            buyers.setdefault(product, set()).add(customer)
    everyone = set().union(*buyers.values())
    expected = []
    for p, own in buyers.items():
        best = sorted((-len(own & other), o) for o, other in buyers.items() if o != p and own & other)[:3]
        expected += [(p, rank, o, -n, -n / len(own), -n / len(own) / (len(buyers[o]) / len(everyone))) for rank, (n, o) in enumerate(best, 1)]
    got = also_bought_products(spark.createDataFrame(sales, "customer_id long, product_id long, quantity long"), k=3).collect()
    assert [tuple(r)[:4] for r in sorted(got)] == [e[:4] for e in sorted(expected)]
    assert all(math.isclose(a, b) for r, e in zip(sorted(got), sorted(expected)) for a, b in zip(r, e))


START = dt.date(2023, 10, 2)
SALES = "product_id long, quantity long, transaction_time timestamp_ntz, first_extracted_at timestamp_ntz"


def forecast(spark, sales):
    products = spark.createDataFrame([(1, 10), (2, 20), (3, 99)], "id long, subcategory_id long")
    subs = spark.createDataFrame([(10, 100), (20, 200)], "id long, category_id long")
    cats = spark.createDataFrame([(100,), (200,), (300,)], "id long")
    rows = forecast_category_demand(spark.createDataFrame(sales, SALES), products, subs, cats, START).collect()
    assert len(rows) == 39 and all(math.isfinite(r.forecast_qty) for r in rows)
    return {(r.category_id, r.week_start): r for r in rows}


def test_forecast_follows_season_and_growth_and_ignores_later_extracts(spark):
    def sale(product, quantity, day):
        at = dt.datetime.combine(day, dt.time(12))
        return product, quantity, at, at + dt.timedelta(hours=14)

    weeks = [START + dt.timedelta(weeks=w) for w in range(-90, 13)]
    # Sales double in the last quarter and are higher by a half in the second year; product 3 has no category.
    sold = lambda day: int(100 * (2 if day.month > 9 else 1) * (1.5 if day.year > 2022 else 1))
    sales = [sale(p, n * sold(day), day) for day in weeks for p, n in ((1, 3), (2, 1), (3, 5))]
    rows = forecast(spark, sales)
    middle = rows[100, START + dt.timedelta(weeks=5)]
    assert (middle.last_year_qty, middle.actual_qty) == (600, 900)
    assert abs(middle.forecast_qty - 900) <= 90
    error = lambda field: sum(abs(r[field] - r.actual_qty) for r in rows.values())
    assert error("forecast_qty") < error("last_year_qty")
    assert all(r.forecast_qty == 0 and r.actual_qty == 0 for (c, _), r in rows.items() if c == 300)

    late = (1, 10**6, dt.datetime(2023, 9, 1), dt.datetime(2023, 10, 2))
    assert {k: r.forecast_qty for k, r in forecast(spark, [*sales, late]).items()} == {k: r.forecast_qty for k, r in rows.items()}
    assert all(r.forecast_qty == 0 for r in forecast(spark, []).values())
    assert all(r.forecast_qty > 0 for (c, _), r in forecast(spark, [sale(1, 5, START - dt.timedelta(days=3))]).items() if c == 100)


def test_migrated_sales_have_the_keys_of_their_time(spark, scratch):
    t = [dt.datetime(2023, m, 1) for m in range(1, 7)]

    def dim(spec, versions):
        rows = [{c: None for c in spec.columns} | {spec.key: k, spec.id: i, "row_insrt_tms": at} for k, i, at in versions]
        return spark.createDataFrame([tuple(r[c] for c in spec.columns) for r in rows], spec.schema())

    # Ids and keys share values on purpose.
    dims = {"store": dim(STORE, [(1, 2, t[0]), (2, 1, t[0])]), "product": dim(PRODUCT, [(1, 3, t[0]), (3, 1, t[4])]),
            "customer": dim(CUSTOMER, [(1, 7, t[1]), (5, 7, t[3]), (7, 5, t[2])])}
    cases = [  # sale id, store, product, customer, time -> missing and new keys
        (1, 2, 3, 7, t[0], None, 1, 1, 1), (2, 1, 1, 7, t[2], None, 2, 3, 1), (3, 1, 3, 7, t[3], None, 2, 1, 5),
        (4, 1, 3, None, t[3], None, 2, 1, None), (5, 9, 8, 7, t[3], "store", None, None, None),
        (6, 1, 8, 99, t[3], "product", None, None, None), (7, 1, 3, 99, t[3], "customer", None, None, None), (8, 2, 1, 5, t[5], None, 1, 3, 7)]
    legacy = spark.createDataFrame([(i, s, p, c, t[0], 1, None, None, "Y", at, at) for i, s, p, c, at, *_ in cases], FACT_SCHEMA)
    tables = migrate_sales(legacy, dims, f"{scratch}/fact")
    report = {r.sls_id: r for r in migration_report(*tables, dims).collect()}
    for i, s, p, c, _, missing, *keys in cases:
        r = report[i]
        assert [r.missing, r.locn_ky, r.pdt_ky, r.customer_ky] == [missing, *keys]
        assert (r.locn_id, r.pdt_id, r.customer_id) == ((s, p, c) if missing is None else (None, None, None))
    assert report[3].customer_from == t[3] and report[4].customer_from is None
    assert sorted(map(str, tables[1].select(*FACT_COLUMNS).collect())) == sorted(map(str, legacy.filter("sls_id in (5, 6, 7)").collect()))

    before = sorted(map(str, tables[0].collect()))
    again, _ = migrate_sales(tables[0].select(*FACT_COLUMNS), dims, f"{scratch}/fact")
    assert sorted(map(str, again.collect())) == before and len(before) == 5
    empty = migrate_sales(legacy.filter(F.lit(False)), dims, f"{scratch}/empty")
    assert migration_report(*empty, dims).isEmpty()
