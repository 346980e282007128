"""Golden tests of the three revenue marts on small hand-made rows (ids are invented)."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart import schemas
from salesmart.operators import marts
from salesmart.plans import refresh

D = dt.date

ORDERS = [
    ("O1", "C1", "P1", 2, 100.00, D(2024, 1, 5), "completed"),
    ("O2", "C1", "P2", 1, 25.50, D(2024, 1, 31), "completed"),
    ("O3", "C2", "P1", 1, 90.00, D(2024, 2, 29), "completed"),
    ("O4", "C2", "P2", 4, 25.00, D(2024, 2, 10), "pending"),
    ("O5", "C3", "P1", 1, 100.00, D(2024, 2, 11), "cancelled"),
    ("O6", "C9", "P2", 2, 20.00, D(2024, 2, 12), "completed"),
    ("O7", "C2", "P9", 1, 10.00, D(2025, 1, 1), "completed"),
    ("O8", "C1", "P2", 3, None, D(2024, 1, 20), "completed"),
    (None, "C2", "P2", 1, 5.00, D(2024, 2, 15), "completed"),
    ("O10", "C3", "P1", 1, 70.00, None, "completed"),
    ("O11", "C1", "P1", 9, 100.00, D(2024, 1, 6), "Completed"),
]
CUSTOMERS = [
    ("C1", "A", "a@example.com", "North", D(2023, 1, 1)),
    ("C2", "B", "b@example.com", "South", D(2023, 6, 15)),
    ("C3", "C", "c@example.com", None, D(2023, 12, 31)),
    ("C4", "D", "d@example.com", "West", D(2024, 1, 2)),
]
PRODUCTS = [
    ("P1", "Monitor", 110.00, "Electronics"),
    ("P2", "Mouse", 30.00, "Electronics"),
    ("P3", "Webcam", 45.00, "Electronics"),
]


@pytest.fixture(scope="module")
def frames(spark):
    return (spark.createDataFrame(ORDERS, schemas.ORDERS), spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
            spark.createDataFrame(PRODUCTS, schemas.PRODUCTS))


def types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in key(r)))


def test_revenue_by_region(frames):
    orders, customers, _ = frames
    out = marts.revenue_by_region(orders, customers)
    assert types(out.schema) == types(schemas.REVENUE_BY_REGION)
    assert rows(out, lambda r: (r[0],)) == [(None, 1, 70.0, 70.0), ("North", 3, 225.5, 112.75), ("South", 2, 105.0, 35.0)]


def test_revenue_by_product(frames):
    orders, _, products = frames
    out = marts.revenue_by_product(orders, products)
    assert types(out.schema) == types(schemas.REVENUE_BY_PRODUCT)
    assert rows(out, lambda r: (r[0],)) == [("P1", "Monitor", "Electronics", 4, 360.0),
                                            ("P2", "Mouse", "Electronics", 7, 70.5)]


def test_monthly_trend(frames):
    orders, _, _ = frames
    out = marts.monthly_trend(orders)
    assert types(out.schema) == types(schemas.MONTHLY_TREND)
    assert rows(out, lambda r: (r[0],)) == [(None, 1, 70.0), ("2024-01", 3, 225.5), ("2024-02", 2, 135.0),
                                            ("2025-01", 1, 10.0)]


def test_revenue_by_region_month_and_by_category(frames):
    orders, customers, products = frames
    assert rows(marts.revenue_by_region_month(orders, customers), lambda r: r[:2]) == [
        (None, None, 1, 70.0), ("North", "2024-01", 3, 225.5), ("South", "2024-02", 1, 95.0), ("South", "2025-01", 1, 10.0)]
    assert rows(marts.revenue_by_category(orders, products), lambda r: r[:1]) == [("Electronics", 11, 430.5)]


def test_revenue_change_drivers(spark):
    from salesmart.operators.change_drivers import revenue_change_drivers
    sold = [("P1", 10, 2.0, 2024), ("P1", 15, 3.0, 2025), ("P2", 4, 5.0, 2024), ("P3", 1, 9.0, 2025), ("P9", 1, 1.0, 2025),
            (None, 1, 2.0, 2024), ("P1", 5, 1.0, 2023), ("P1", None, 1.0, 2024)]
    orders = spark.createDataFrame([(f"O{i}", "C1", p, q, u, D(y, 5, 1), "completed") for i, (p, q, u, y) in enumerate(sold)], schemas.ORDERS)
    goods = spark.createDataFrame([("P1", "a"), ("P2", "a"), ("P3", "b")], "product_id string, category string")
    assert rows(revenue_change_drivers(orders, goods), lambda r: r[:1]) == [
        (None, 2.0, 1.0, 0.0, 0.0, -1.0), ("a", 40.0, 45.0, 10.0, 15.0, -20.0), ("b", 0.0, 9.0, 0.0, 0.0, 9.0)]


def test_duplicate_customer_rows_multiply(spark, frames):
    orders, customers, _ = frames
    doubled = customers.unionByName(customers.where("customer_id = 'C1'"))
    north = [r for r in marts.revenue_by_region(orders, doubled).collect() if r["region"] == "North"][0]
    assert tuple(north) == ("North", 6, 451.0, 112.75)


def test_empty_orders_give_empty_marts(spark, frames):
    _, customers, products = frames
    empty = spark.createDataFrame([], schemas.ORDERS)
    assert marts.revenue_by_region(empty, customers).count() == 0
    assert marts.revenue_by_product(empty, products).count() == 0
    assert marts.monthly_trend(empty).count() == 0


def test_marts_from_one_base_equal_direct_marts(frames):
    orders, customers, products = frames
    built = refresh.marts_from_base(marts.mart_base(orders), customers, products)
    direct = {"revenue_by_region": marts.revenue_by_region(orders, customers),
              "revenue_by_product": marts.revenue_by_product(orders, products),
              "monthly_trend": marts.monthly_trend(orders)}
    for name, df in built.items():
        assert rows(df, lambda r: r) == rows(direct[name], lambda r: r), name


def test_marts_disagree_only_through_joins(frames):
    orders, customers, products = frames
    totals = [sum(r["total_revenue"] or 0 for r in df.collect()) for df in (
        marts.revenue_by_region(orders, customers), marts.revenue_by_product(orders, products),
        marts.monthly_trend(orders))]
    assert totals == pytest.approx([400.5, 430.5, 440.5])


def test_non_completed_rows_change_nothing(spark, frames):
    orders, customers, _ = frames
    extra = spark.createDataFrame([("X1", "C1", "P1", 5, 1000.0, D(2024, 3, 1), "pending"),
                                   ("X2", "C2", "P1", 5, 1000.0, D(2024, 3, 1), " completed")], schemas.ORDERS)
    before = rows(marts.revenue_by_region(orders, customers), lambda r: r)
    after = rows(marts.revenue_by_region(orders.unionByName(extra), customers), lambda r: r)
    assert before == after


def test_repartitioning_changes_nothing(frames):
    orders, customers, _ = frames
    a = rows(marts.revenue_by_region(orders, customers), lambda r: r)
    b = rows(marts.revenue_by_region(orders.repartition(7, "order_date"), customers.repartition(3)), lambda r: r)
    assert a == b


def test_co_purchased_pairs_split_large_baskets(spark):
    from itertools import combinations

    from salesmart.operators.baskets import co_purchased_products
    rows = []
    for day in range(1, 5):
        for p in range(40 if day < 4 else 7):
            rows.append((f"O{day}-{p}", "C_BIG", f"P{p:02d}", 1, 1.0, D(2024, 1, day), "completed"))
        rows.append((f"Q{day}", "C_SMALL", "P00", 1, 1.0, D(2024, 1, day), "completed"))
        rows.append((f"R{day}", "C_SMALL", "P01", 1, 1.0, D(2024, 1, day), "pending"))
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    baskets = {}
    for o, c, p, _, _, d, s in rows:
        if s == "completed":
            baskets.setdefault((c, d), set()).add(p)
    expect = {}
    for items in baskets.values():
        for a, b in combinations(sorted(items), 2):
            expect[(a, b)] = expect.get((a, b), 0) + 1
    expect = {k: v for k, v in expect.items() if v >= 3}
    for chunk in (256, 8, 3):
        got = {(r["product_a"], r["product_b"]): r["baskets"]
               for r in co_purchased_products(orders, chunk_size=chunk).collect()}
        assert got == expect, chunk


def test_pairs_of_small_and_large_baskets_are_added_up(spark):
    """Made-up baskets; those above five products are counted in place, the others written out as pairs."""
    import random
    from collections import Counter
    from itertools import combinations

    from salesmart.operators.baskets import co_purchased_products
    pick = random.Random(4)
    baskets = {(f"C{i}", D(2024, 1, 1 + i % 9)): pick.sample(range(45), 30 if i % 4 == 0 else pick.randrange(1, 6)) for i in range(60)}
    rows = [("O", c, f"P{p}", 1, 1.0, d, "completed") for (c, d), products in baskets.items() for p in products]
    counts = Counter(pair for products in baskets.values() for pair in combinations(sorted(f"P{p}" for p in products), 2))
    orders = spark.createDataFrame(rows + rows[:50], schemas.ORDERS)
    for least in (3, 6):
        got = [tuple(r) for r in co_purchased_products(orders, least, chunk_size=12, small=5).collect()]
        assert sorted(got) == sorted((*pair, n) for pair, n in counts.items() if n >= least)


def test_with_clean_keys_all_marts_sum_to_the_same_revenue(spark):
    """Made-up rows whose ids all match exactly one dimension row."""
    import random
    rnd = random.Random(2)
    people = [(f"C{i}", "n", "e", rnd.choice(["North", "South", None]), None) for i in range(20)]
    items = [(f"P{i}", rnd.choice(["Lamp", None]), 9.0, rnd.choice(["Furniture", "Office"])) for i in range(15)]
    rows = [(f"O{i}", f"C{rnd.randrange(20)}", f"P{rnd.randrange(15)}", rnd.choice([1, 2, None]),
             rnd.choice([1.25, 3.5, None]), rnd.choice([D(2024, 1, 1), D(2024, 5, 5), None]),
             rnd.choice(["completed", "completed", "pending"])) for i in range(300)]
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    sums = [sum(r["total_revenue"] or 0 for r in df.collect()) for df in (
        marts.revenue_by_region(orders, spark.createDataFrame(people, schemas.CUSTOMERS)),
        marts.revenue_by_product(orders, spark.createDataFrame(items, schemas.PRODUCTS)),
        marts.monthly_trend(orders))]
    assert sums[0] == pytest.approx(sums[1]) and sums[1] == pytest.approx(sums[2])
