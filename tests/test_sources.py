"""Delivered-text parsing: the feed conventions, edge rows, and the quoted variant.

The lines below are made up for the tests, including the deliberately malformed ones."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.sources.delimited import checked_lines, parse_feed_lines, read_customers, read_delimited, read_orders, read_products

EDGE = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType()),
                     T.StructField("d", T.DateType()), T.StructField("z", T.StringType())])

LINES = [
    "k,n,d,z",
    "a,1,2024-01-05,x",
    "b,oops,2024-13-01,x",
    "c,2",
    "d,3,2024-01-05,x,extra",
    '"e,f",4,2024-01-05,x',
    ",5,2024-01-05,\\N",
    "g, 6,2024-1-5, x",
    "",
    "h,+7, 2024-02-29 ,y\r",
    "i,99999999999,2024-02-30,z",
    "j,-8,31/01/2024,",
]

EXPECTED = [
    ("a", 1, dt.date(2024, 1, 5), "x"),
    ("b", None, None, "x"),
    ("c", 2, None, None),
    ("d", 3, dt.date(2024, 1, 5), "x"),
    ('"e', None, None, "2024-01-05"),
    (None, 5, dt.date(2024, 1, 5), None),
    ("g", None, dt.date(2024, 1, 5), " x"),
    ("h", 7, dt.date(2024, 2, 29), "y"),
    ("i", None, None, "z"),
    ("j", -8, None, None),
]


def lines_frame(spark, lines, feed="edge", file_name="raw/edge/dt=2024-01-01/part-0.csv"):
    rows = [(feed, file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string")


def test_plain_lines(spark):
    out = parse_feed_lines(lines_frame(spark, LINES), "edge", EDGE)
    got = [tuple(r)[2:] for r in out.orderBy("line_no").collect()]
    assert got == EXPECTED


def test_header_is_skipped_whatever_it_says(spark):
    two = lines_frame(spark, ["﻿whatever", "a,1,2024-01-05,x"]).unionByName(
        lines_frame(spark, ["k,n,d,z\r", "b,2,2024-01-06,y"], file_name="raw/edge/dt=2024-01-02/part-0.csv"))
    out = parse_feed_lines(two, "edge", EDGE)
    assert sorted(r["k"] for r in out.collect()) == ["a", "b"]


def test_line_numbers_and_files_are_kept(spark):
    out = parse_feed_lines(lines_frame(spark, LINES), "edge", EDGE)
    assert [r["line_no"] for r in out.orderBy("line_no").collect()] == [2, 3, 4, 5, 6, 7, 8, 10, 11, 12]


def test_doubles_allow_spaces_and_nan(spark):
    schema = T.StructType([T.StructField("v", T.DoubleType())])
    lines = ["v", " 3", "1,5", "NaN", "oops", "-2.50", ".5", "1e3", ""]
    got = [r["v"] for r in parse_feed_lines(lines_frame(spark, lines), "edge", schema).orderBy("line_no").collect()]
    assert got[0] == 3.0 and got[1] == 1.0 and got[2] != got[2] and got[3] is None
    assert got[4:] == [-2.5, 0.5, 1000.0]


def _python_quoted_reference(line: str, width: int) -> list:
    """Brute-force split by the stated rule: a field opening with a quote runs to the next quote
    followed by a comma or the end; doubled quotes inside stand for one."""
    fields, i = [], 0
    while True:
        if line.startswith('"', i):
            j = i + 1
            while True:
                k = line.find('"', j)
                if k < 0:
                    break
                if k + 1 == len(line) or line[k + 1] == ",":
                    break
                j = k + 1
            if k >= 0:
                fields.append(line[i + 1:k].replace('""', '"'))
                i = k + 1
                if i == len(line):
                    break
                i += 1
                continue
        k = line.find(",", i)
        if k < 0:
            fields.append(line[i:])
            break
        fields.append(line[i:k])
        i = k + 1
    fields = [None if f in ("", "\\N") else f for f in fields]
    return (fields + [None] * width)[:width]


def test_quoted_lines_match_brute_force(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abcd"])
    lines = ["a,b,c,d", '"x,y",2,"q",z', 'p,"he said ""hi""",r,s', '"open,1,2', ',"",\\N,"a""b"', 'u,v"w,x,"y,z"']
    got = [list(r)[2:] for r in parse_feed_lines(lines_frame(spark, lines), "edge", schema, quoted=True)
           .orderBy("line_no").collect()]
    assert got == [_python_quoted_reference(line, 4) for line in lines[1:]]


def test_quoted_lines_agree_with_python_csv_on_simple_quoting(spark):
    lines = ["h", 'O1,"Smith, Jr.",P1,2,3.5,2024-01-02,completed']
    out = parse_feed_lines(lines_frame(spark, lines, feed="orders"), "orders", quoted=True).collect()[0]
    ref = next(csv.reader(io.StringIO(lines[1])))
    assert [out["order_id"], out["customer_id"], out["product_id"]] == ref[:3]


def test_files_read_with_fixed_schema(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-csv-")
    for name, body in {"a.csv": "k,n,d,z\na,1,2024-01-05,x\nb,oops,2024-13-01,x\n",
                       "b.csv": "k,n,d,z\r\nc,2\r\n\r\nd,3,2024-01-05,x,extra\r\n"}.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(body)
    got = sorted(tuple(r) for r in read_delimited(spark, folder, EDGE).collect())
    assert got == [("a", 1, dt.date(2024, 1, 5), "x"), ("b", None, None, "x"), ("c", 2, None, None),
                   ("d", 3, dt.date(2024, 1, 5), "x")]


@pytest.mark.parametrize("feed", ["orders", "customers", "products"])
def test_feed_schemas_are_positional(spark, feed):
    schema = schemas.FEEDS[feed]
    header = ",".join(reversed(schema.fieldNames()))
    out = parse_feed_lines(lines_frame(spark, [header, "X1"], feed=feed), feed)
    assert out.columns == ["file_name", "line_no", *schema.fieldNames()]
    assert out.collect()[0][2] == "X1"


def test_named_feed_readers(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-feeds-")
    bodies = {
        "orders": "order_id,customer_id,product_id,quantity,unit_price,order_date,status\n"
                  "O1,C1,P1,2, 3.50,2024-1-5,completed\nO2,C1,P1,x,\\N,,pending\n",
        "customers": "customer_id,name,email,region,signup_date\nC1,\"Doe, Jo\",jo@example.com,North,2023-01-01\n",
        "products": "product_id,product_name,unit_price,category\nP1,Lamp,NaN,Furniture\n",
    }
    for feed, body in bodies.items():
        os.makedirs(os.path.join(folder, feed))
        with open(os.path.join(folder, feed, "part-0.csv"), "w") as fh:
            fh.write(body)
    orders = sorted(tuple(r) for r in read_orders(spark, os.path.join(folder, "orders")).collect())
    assert orders == [("O1", "C1", "P1", 2, 3.5, dt.date(2024, 1, 5), "completed"),
                      ("O2", "C1", "P1", None, None, None, "pending")]
    people = read_customers(spark, os.path.join(folder, "customers")).collect()[0]
    assert (people["name"], people["email"], people["region"]) == ('"Doe', ' Jo"', "jo@example.com")
    quoted = read_customers(spark, os.path.join(folder, "customers"), quoted=True).collect()[0]
    assert (quoted["name"], quoted["region"]) == ("Doe, Jo", "North")
    product = read_products(spark, os.path.join(folder, "products")).collect()[0]
    assert product["unit_price"] != product["unit_price"]


def test_file_reader_types_like_the_line_parser(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-same-")
    with open(os.path.join(folder, "part-0.csv"), "w", newline="") as fh:
        fh.write("\n".join(LINES) + "\n")
    got = sorted((tuple(r) for r in read_delimited(spark, folder, EDGE).collect()), key=str)
    assert got == sorted(EXPECTED, key=str)


def test_damaged_lines_have_reasons(spark):
    found = {r.line_no: r.reasons for r in checked_lines(lines_frame(spark, LINES), "edge", EDGE).collect()}
    assert found == {2: [], 3: ["bad_d", "bad_n"], 4: ["missing_fields"], 5: ["extra_fields"], 6: ["bad_d", "bad_n", "extra_fields"],
                     7: [], 8: ["bad_n"], 10: [], 11: ["bad_d", "bad_n"], 12: ["bad_d"]}
