"""Publishing and the daily job: safe replacement, registration, reruns, run log, Snappy files.

Small tables are made up for the tests; the daily job runs over the smallest test data."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from salesmart.plans import publish, refresh
from salesmart.session import local_path
from salesmart.sources.catalog import ensure_namespace
from salesmart.sources.tables import table_path


def _root(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"salesmart-{prefix}-")


def test_publish_replaces_whole_table(spark):
    root = _root("pub")
    ensure_namespace(spark, "pub_a", f"{root}/_catalog")
    first = spark.createDataFrame([("North", 1), ("Gone", 2)], "region string, n long")
    second = spark.createDataFrame([("North", 5)], "region string, n long")
    p1 = publish.publish(spark, first, "pub_a.t", root, "v1")
    assert sorted(tuple(r) for r in spark.table("pub_a.t").collect()) == [("Gone", 2), ("North", 1)]
    p2 = publish.publish(spark, second, "pub_a.t", root, "v2")
    assert p1 != p2
    assert [tuple(r) for r in spark.table("pub_a.t").collect()] == [("North", 5)]
    assert sorted(tuple(r) for r in spark.read.parquet(p1).collect()) == [("Gone", 2), ("North", 1)]


def test_failed_write_leaves_old_version_readable(spark):
    root = _root("fail")
    ensure_namespace(spark, "pub_b", f"{root}/_catalog")
    publish.publish(spark, spark.createDataFrame([(1,)], "x int"), "pub_b.t", root, "v1")
    bad = spark.createDataFrame([(0,)], "x int").select((F.lit(1) / F.col("x")).cast("int").alias("x")) \
        .where(F.assert_true(F.col("x").isNotNull() & F.lit(False)).isNull())
    with pytest.raises(Exception):
        publish.publish(spark, bad, "pub_b.t", root, "v2")
    assert [r["x"] for r in spark.table("pub_b.t").collect()] == [1]


def test_files_are_snappy_parquet(spark):
    root = _root("snappy")
    path = publish.write_version(spark.range(10), f"{root}/t/v1")
    files = glob.glob(os.path.join(local_path(path), "*.parquet"))
    assert files and all(".snappy." in f for f in files)


def test_register_switches_location(spark):
    root = _root("reg")
    ensure_namespace(spark, "pub_c", f"{root}/_catalog")
    a = publish.write_version(spark.createDataFrame([("a",)], "m string"), f"{root}/a")
    b = publish.write_version(spark.createDataFrame([("b",)], "m string"), f"{root}/b")
    publish.register_published(spark, "pub_c.trend", a)
    assert [r["m"] for r in spark.table("pub_c.trend").collect()] == ["a"]
    publish.register_published(spark, "pub_c.trend", b)
    assert [r["m"] for r in spark.table("pub_c.trend").collect()] == ["b"]


def test_full_refresh_rerun_is_idempotent_and_logged(spark):
    folder = data_dir("sf0.001")
    sources = {"orders": table_path(folder, "purchases"), "customers": table_path(folder, "buyers"),
               "products": table_path(folder, "goods")}
    root = _root("refresh")
    first = {r["table_name"]: r["row_count"] for r in
             refresh.full_refresh(spark, sources, root, fmt="parquet", raw_namespace="rf_raw",
                                  mart_namespace="rf_marts").collect()}
    snapshot = sorted((tuple(r) for r in spark.table("rf_marts.revenue_by_region").collect()), key=str)
    second = {r["table_name"]: r["row_count"] for r in
              refresh.full_refresh(spark, sources, root, fmt="parquet", raw_namespace="rf_raw",
                                   mart_namespace="rf_marts").collect()}
    assert first == second and set(first) == set(refresh.MART_NAMES)
    assert sorted((tuple(r) for r in spark.table("rf_marts.revenue_by_region").collect()), key=str) == snapshot
    log = spark.read.parquet(f"{root}/runs")
    assert log.select("run_id").distinct().count() == 2 and log.count() == 6


def test_redeclaring_a_source_keeps_its_files_and_refuses_managed_tables(spark):
    from salesmart import schemas
    from salesmart.sources.catalog import register_source
    root = _root("declare")
    ensure_namespace(spark, "decl_a", f"{root}/_catalog")
    path = f"{root}/products"
    spark.createDataFrame([("P1", "Lamp", 1.0, "Furniture")], schemas.PRODUCTS).write.parquet(path)
    for _ in range(2):
        register_source(spark, "decl_a.products", path, schemas.PRODUCTS, fmt="parquet")
        assert spark.table("decl_a.products").count() == 1
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("decl_a.managed")
    with pytest.raises(ValueError):
        register_source(spark, "decl_a.managed", path, schemas.PRODUCTS, fmt="parquet")
    assert spark.table("decl_a.managed").count() == 1
