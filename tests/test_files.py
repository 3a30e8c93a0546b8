"""File readers and line parsers on small files and rows the tests write."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from cartwheel.plans import custom
from cartwheel.sources.sinks import read_text, write_text, write_tsv
from tests.oracle import assert_same


def _write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_text_writer_round_trip_and_refuses_existing(spark, tmp_path):
    # Made-up rows with nulls, padding, tabs and quotes for the test.
    df = spark.createDataFrame([(1, " a ", None, "x\ty"), (2, "", "q\"z", None), (3, "two\nlines\r", "\\n\\\\", "\\N")],
                               "id bigint, a string, b string, c string")
    path = str(tmp_path / "out")
    write_text(df, path)
    back = read_text(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert spark.read.text(path).count() == 3
    with pytest.raises(Exception):
        write_tsv(df, path)


def test_inference_over_line_table(spark, sf_dir):
    df = custom.inferred_customer_read_job(spark, sf_dir)
    assert df.columns == ["CustomerID", "FName", "MName", "LName", "Gender", "Email"]
    assert df.count() > 0


def test_product_price_range(spark, sf_dir, duck, odd_dir, duck_odd):
    assert_same(custom.product_price_range_job(spark, sf_dir), duck, custom.PRODUCT_PRICE_RANGE_SQL)
    assert_same(custom.product_price_range_job(spark, odd_dir), duck_odd, custom.PRODUCT_PRICE_RANGE_SQL)


def test_price_range_independent_of_partitioning(spark, odd_dir):
    items = spark.read.parquet(f"{odd_dir}/retail_order_items.parquet")
    one = sorted(custom.product_price_range(items.repartition(1)).collect())
    seven = sorted(custom.product_price_range(items.repartition(7)).collect())
    assert one == seven


def test_merge_folds_a_hot_key_in_several_tasks(spark):
    from cartwheel.operators.caller import apply_aggregate

    rows = spark.range(0, 20_000, numPartitions=40).selectExpr("if(id % 10 = 0, id div 100, null) as k", "1L as n")
    one = lambda pdf: pdf[["k", "n"]]
    found = apply_aggregate(rows, ["k"], one, lambda acc: {"n": int(acc["n"].sum())}, T.StructType([T.StructField("n", T.LongType())]), fan_in=8)
    counts = {r.k: r.n for r in found.collect()}
    assert counts == {None: 18_000} | {k: 10 for k in range(200)} and found.count() == 201


def test_partition_summaries_cover_every_row(spark, sf_dir):
    items = spark.read.parquet(f"{sf_dir}/retail_order_items.parquet")
    for n in (1, 7):
        rows = custom.per_partition_summaries(items.repartition(n)).collect()
        assert sorted(r["partition_id"] for r in rows) == list(range(n))
        assert sum(r["rows"] for r in rows) == items.count()
        assert sum(r["units"] for r in rows) == items.agg({"quantity": "sum"}).first()[0]
        plain = custom.per_partition_summaries(items.repartition(n), numbered=False).collect()
        assert len(plain) == n and {r["partition_id"] for r in plain} == {None} and sum(r["rows"] for r in plain) == items.count()


def _python_type(values):
    """Narrowest of int, bigint, string holding every value (customer exports
    carry only ids and text, so wider numeric types do not arise)."""
    def is_int(v, bits):
        digits = v.strip().lstrip("+-")
        return digits.isdigit() and -2 ** (bits - 1) <= int(v) < 2 ** (bits - 1)

    if all(is_int(v, 32) for v in values):
        return "int"
    if all(is_int(v, 64) for v in values):
        return "bigint"
    return "string"


def test_inferred_read_matches_brute_force(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/raw_lines.parquet").where("file_name like 'exports/customers/%'")
    lines = sorted((r["line_no"], r["line"]) for r in raw.collect())
    header = lines[0][1].lstrip("﻿").rstrip("\r")
    body = [line.lstrip("﻿").rstrip("\r") for _, line in lines]
    body = [line for line in body if line not in ("", header)]
    names = header.split("\t")
    columns = []
    for i in range(len(names)):
        vals = []
        for line in body:
            parts = line.split("\t")
            v = parts[i].strip(" ") if i < len(parts) else None
            vals.append(None if v in (None, "", "NULL") else v)
        columns.append(vals)
    expected_types = [_python_type([v for v in col if v is not None]) for col in columns]
    df = custom.inferred_customer_read_job(spark, sf_dir)
    assert df.columns == names
    assert [t for _, t in df.dtypes] == expected_types
    assert df.count() == len(body)
    got = sorted(tuple(None if x is None else str(x) for x in r) for r in df.collect())
    want = sorted(tuple(None if v is None else (str(int(v)) if t != "string" else v)
                        for v, t in zip(row, expected_types)) for row in zip(*columns))
    assert got == want
