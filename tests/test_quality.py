"""Data-quality checks on small hand-made rows (all ids and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.operators import quality

D = dt.date
T0 = dt.datetime(2024, 1, 1)

PURCHASES = ("order_id string, customer_id string, product_id string, quantity int, unit_price double, "
             "order_date date, status string, loaded_at timestamp")
BUYERS = "customer_id string, name string, email string, region string, signup_date date, loaded_at timestamp"
GOODS = "product_id string, product_name string, unit_price double, category string, loaded_at timestamp"

ALLOWED = [("orders", "status", v) for v in ("completed", "pending", "cancelled")] + \
          [("customers", "region", v) for v in ("North", "South", "East", "West")] + \
          [("products", "category", v) for v in ("Electronics", "Accessories", "Furniture")] + \
          [("customers", "category", "Furniture")]


@pytest.fixture(scope="module")
def frames(spark):
    orders = spark.createDataFrame([
        ("O1", "C1", "P1", 1, 2.0, D(2024, 1, 1), "completed", T0),
        ("O1", "C1", "P1", 1, 2.0, D(2024, 1, 1), "completed", T0),
        ("O2", "c1", "P9", 0, float("nan"), None, " completed", T0),
        (None, None, None, None, -1.0, D(2024, 1, 2), None, T0),
        ("O3", "C2", "P2", -3, None, D(2024, 1, 3), "Completed", T0),
    ], PURCHASES)
    buyers = spark.createDataFrame([
        ("C1", "A", "a@x", "North", None, T0), ("C1", "A", "a@x", "north", None, T0),
        ("C2", "B", "b@x", "\tEast ", None, T0), (None, "N", None, None, None, T0),
    ], BUYERS)
    goods = spark.createDataFrame([
        ("P1", "Lamp", 1.0, "Furniture", T0), ("P2", "Desk", 2.0, "Office ", T0),
    ], GOODS)
    allowed = spark.createDataFrame(ALLOWED, "table_name string, column_name string, value string")
    return orders, buyers, goods, allowed


def test_contract_check_counts(frames):
    orders, buyers, goods, allowed = frames
    got = {(r["table_name"], r["rule"]): r["violations"] for r in
           quality.contract_check(orders, buyers, goods, allowed).collect()}
    assert got == {
        ("orders", "null_key"): 1, ("orders", "duplicate_key"): 1, ("orders", "unknown_customer"): 1,
        ("orders", "unknown_product"): 1, ("orders", "bad_status"): 3,
        ("customers", "null_key"): 1, ("customers", "duplicate_key"): 1, ("customers", "bad_region"): 3,
        ("products", "null_key"): 0, ("products", "duplicate_key"): 0, ("products", "bad_category"): 1,
    }


def test_validate_reasons_are_sorted_rule_names(frames):
    orders, _, _, allowed = frames
    got = [(r["order_id"], r["reasons"]) for r in quality.validate_orders(orders, allowed).collect()]
    assert got == [
        ("O1", []), ("O1", []),
        ("O2", ["bad_quantity", "bad_status", "bad_unit_price", "null_order_date"]),
        (None, ["bad_quantity", "bad_status", "bad_unit_price", "null_customer_id", "null_order_id",
                "null_product_id"]),
        ("O3", ["bad_quantity", "bad_status", "bad_unit_price"]),
    ]


def test_region_variants_map_trimmed_case_folded_values(frames):
    _, buyers, _, allowed = frames
    got = {r["region"]: (r["canonical"], r["row_count"], r["exact"])
           for r in quality.region_variants(buyers, allowed).collect()}
    assert got == {"North": ("North", 1, True), "north": ("North", 1, False),
                   "\tEast ": ("East", 1, False), None: (None, 1, False)}


def test_orphans_keep_repeats_and_flag_each_side(frames):
    orders, buyers, goods, _ = frames
    got = [(r["order_id"], r["missing_customer"], r["missing_product"])
           for r in quality.orphan_orders(orders, buyers, goods).collect()]
    assert got == [("O2", True, True)]


def test_orphans_of_large_accounts_and_rows_without_ids(spark):
    """Made-up rows; ids of more than three rows count as large."""
    customers, products = ["known", "gone", "few", None, "C1"], ["P1", "lost", None]
    rows = [(f"O{i}", c, p) for i in range(8) for c in customers for p in products if c != "few" or i == 0]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string")
    buyers, goods = spark.createDataFrame([("known",), ("C1",), ("C1",)], "customer_id string"), spark.createDataFrame([("P1",)], "product_id string")
    expect = [(*r, r[1] in ("gone", "few"), r[2] == "lost") for r in rows if r[1] in ("gone", "few") or r[2] == "lost"]
    for many in (3, 100):
        assert sorted(map(tuple, quality.orphan_orders(orders, buyers, goods, many).collect()), key=str) == sorted(expect, key=str)


def test_duplicate_keys_count_versions(frames):
    orders, buyers, goods, _ = frames
    got = {(r["table_name"], r["key_value"]): (r["row_count"], r["versions"]) for r in quality.duplicate_keys(
        {"orders": (orders, "order_id"), "customers": (buyers, "customer_id"),
         "products": (goods, "product_id")}).collect()}
    assert got == {("orders", "O1"): (2, 1), ("customers", "C1"): (2, 2)}


def test_column_profile_counts_nan_once(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,)], "v double")
    row = quality.column_profile({"t": df}).collect()[0]
    assert (row["row_count"], row["null_count"], row["distinct_count"]) == (4, 1, 2)


def test_domains_of_any_size(spark, frames):
    orders, _, _, allowed = frames
    codes = spark.range(20_000).selectExpr("'orders' table_name", "'status' column_name", "concat('s', id) value")
    found = quality.status_variants(orders, allowed.unionByName(codes)).collect()
    assert {r["status"]: (r["canonical"], r["row_count"], r["exact"]) for r in found} == {
        "completed": ("completed", 2, True), " completed": ("completed", 1, False),
        "Completed": ("completed", 1, False), None: (None, 1, False)}


def test_current_regional_revenue_counts_resent_rows_once(spark):
    later = dt.datetime(2024, 2, 1)
    orders = spark.createDataFrame([
        ("O1", "C1", "P1", 1, 2.0, D(2024, 1, 1), "completed", T0), ("O1", "C1", "P1", 3, 2.0, D(2024, 1, 1), "completed", later),
        ("O2", "C2", "P1", 1, 5.0, None, "completed", T0), ("O3", "C3", "P1", 1, 1.0, None, "completed", T0),
        ("O4", "C4", "P1", 1, None, None, "completed", T0), ("O5", "C1", "P1", 1, 9.0, None, "completed", T0),
        ("O5", "C1", "P1", 1, 9.0, None, "cancelled", later), ("O6", "C9", "P1", 1, 9.0, None, "completed", T0)], PURCHASES)
    buyers = spark.createDataFrame([
        ("C1", "A", None, "South", None, T0), ("C1", "A", None, "North", None, later), ("C2", "B", None, " north", None, T0),
        ("C3", "C", None, None, None, T0), ("C4", "D", None, "Central", None, T0)], BUYERS)
    allowed = spark.createDataFrame(ALLOWED, "table_name string, column_name string, value string")
    found = quality.revenue_by_region_current(orders, buyers, allowed).collect()
    assert sorted(map(tuple, found), key=str) == [("North", 2, 2, 11.0, 5.5), (None, 2, 2, 1.0, 1.0)]
