"""Generic operators on rows the tests build, including odd rows."""

from pyspark.sql import functions as F

from cartwheel.operators import keyed, row_ids, sampling
from cartwheel.operators.joins import join_pairs


def _pairs(spark):
    # Keyed values with nulls, negatives, a hot key and duplicates.
    rows = [("A", 3), ("B", 5), ("A", 2), ("B", 4), ("A", 1), ("A", None), ("C", -3), ("A", 1)]
    rows += [("H", i % 7) for i in range(500)]
    return spark.createDataFrame(rows, "key string, value int")


def test_reduce_count_fold_and_group(spark):
    df = _pairs(spark)
    sums = {r["key"]: r["value"] for r in keyed.reduce_by_key(df, ["key"], "value", num_partitions=3).collect()}
    assert sums["A"] == 7 and sums["B"] == 9 and sums["C"] == -3
    counts = {r["key"]: r["n"] for r in keyed.count_by_key(df, ["key"]).collect()}
    assert counts["A"] == 5 and counts["H"] == 500
    avg = keyed.aggregate_by_key(
        df, ["key"], {"s": F.sum("value"), "n": F.count("value")},
        lambda acc: [(acc["s"] / acc["n"]).alias("avg")])
    assert {r["key"]: r["avg"] for r in avg.collect()}["B"] == 4.5
    groups = {r["key"]: r["value"] for r in keyed.group_by_key(df, ["key"], "value").collect()}
    assert groups["A"] == [None, 1, 1, 2, 3] and groups["B"] == [4, 5]


def test_sorted_multiset_matches_sorted_list(spark):
    df = _pairs(spark).where("value is not null")
    got = {r["key"]: r["vals"] for r in keyed.sorted_multiset(df, ["key"], "value", "vals").collect()}
    expected = {}
    for r in df.collect():
        expected.setdefault(r["key"], []).append(r["value"])
    assert got == {k: sorted(v) for k, v in expected.items()}


def test_remainder_keeps_sign(spark):
    df = spark.createDataFrame([(-3,), (3,), (4,)], "n int")
    odd = [r["n"] for r in df.where("n % 2 != 0").collect()]
    assert sorted(odd) == [-3, 3]


def test_hash_sample_is_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "order_id")
    one = sorted(r[0] for r in sampling.hash_sample(df.repartition(1), "order_id", 0.2).collect())
    seven = sorted(r[0] for r in sampling.hash_sample(df.repartition(7), "order_id", 0.2).collect())
    assert one == seven and 800 < len(one) < 1200


def test_row_ids_are_gap_free_in_key_order(spark):
    rows = [(k % 13, k % 3, f"v{k}") for k in range(2000)] + [(5, 1, "dup")] * 50
    df = spark.createDataFrame(rows, "a int, b int, c string").repartition(5)
    out = row_ids.assign_row_ids(df, ["a", "b"], num_ranges=6).collect()
    ids = sorted(r["row_id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r["row_id"])
    keys = [(r["a"], r["b"]) for r in ordered]
    assert keys == sorted(keys)


def test_join_pairs_nests_both_sides(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, l string")
    right = spark.createDataFrame([(1, 10), (1, 11), (None, 0)], "k int, r int")
    rows = join_pairs(left, right, "k").collect()
    assert sorted((r["k"], r["left"]["l"], r["right"]["r"]) for r in rows) == [(1, "a", 10), (1, "a", 11)]


def test_catalog_table_load_truncate_reload(spark, tmp_path):
    from cartwheel.operators.tables import insert_select, reload_table, truncate_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS cartwheel_test_db LOCATION '{tmp_path}/db'")
    spark.sql("CREATE TABLE IF NOT EXISTS cartwheel_test_db.t (a BIGINT, b STRING) USING parquet")
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "first bigint, second string")
    insert_select(rows, "cartwheel_test_db.t")  # by position: names differ
    insert_select(rows, "cartwheel_test_db.t")
    assert spark.table("cartwheel_test_db.t").count() == 4
    truncate_table(spark, "cartwheel_test_db.t")
    assert spark.table("cartwheel_test_db.t").count() == 0
    insert_select(rows.where("first = 2"), "cartwheel_test_db.t")
    assert [tuple(r) for r in spark.table("cartwheel_test_db.t").collect()] == [(2, "y")]
    again = reload_table(spark, rows, "cartwheel_test_db.t", "a BIGINT, b STRING")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "x"), (2, "y")]


def test_run_stamp_is_year_first_utc_and_sorts():
    import datetime as dt

    from cartwheel.plans.datasets import run_stamp

    early = run_stamp(dt.datetime(2025, 1, 31, 23, 59, 59, 89_000, tzinfo=dt.timezone.utc))
    later = run_stamp(dt.datetime(2025, 2, 1, 0, 0, 0, 0, tzinfo=dt.timezone.utc))
    assert early == "20250131T235959.089Z" and early < later


def test_caller_scalar_and_generator_match_builtins(spark, odd_dir):
    import pandas as pd
    from pyspark.sql import types as T

    from cartwheel.operators.caller import apply_generator, apply_scalar
    from cartwheel.plans.revenue import item_units

    items = spark.read.parquet(f"{odd_dir}/retail_order_items.parquet")
    doubled = items.select("item_id", "quantity",
                           apply_scalar(lambda q: q * 2, T.LongType(), "quantity").alias("q2"))
    assert doubled.where("q2 != quantity * 2").count() == 0

    def expand(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, u, p, c) for i, q, p, c in zip(pdf.item_id, pdf.quantity, pdf.product_id, pdf.price)
                for u in range(1, int(q) + 1)]
        return pd.DataFrame(rows, columns=["item_id", "unit_no", "product_id", "price"])

    once = items.dropDuplicates(["item_id"]).select("item_id", "quantity", "product_id", "price")
    generated = apply_generator(once, expand,
                                "item_id bigint, unit_no int, product_id bigint, price decimal(19,4)")
    assert sorted(generated.collect()) == sorted(item_units(items).collect())


def test_emoji_yields_no_word(spark):
    from cartwheel.functions.tokens import words

    df = spark.createDataFrame([("good \u2764\ufe0f bike \u0645\u064e",)], "s string")
    assert df.select(words(F.col("s"))).first()[0] == ["good", "bike", "\u0645\u064e"]


def test_incremental_load_keeps_later_rows_of_a_loaded_day(spark, tmp_path):
    from cartwheel.plans.warehouse import fact_incremental_load

    def facts(*rows):
        return spark.createDataFrame(rows, "order_number string, line_number int, amount int, loaded string").select(
            "order_number", "line_number", "amount", F.to_timestamp_ntz("loaded").alias("order_date"),
            F.to_timestamp_ntz("loaded").alias("loaded_at"))

    morning, afternoon = ("SO1", 1, 5, "2024-01-01 10:00:00"), ("SO1", 2, 6, "2024-01-01 15:00:00")
    assert fact_incremental_load(spark, facts(morning), str(tmp_path / "t")).count() == 1
    assert fact_incremental_load(spark, facts(morning, afternoon), str(tmp_path / "t")).count() == 2
    later = ("SO2", 1, 7, "2024-01-03 09:00:00")
    assert fact_incremental_load(spark, facts(morning, afternoon, later), str(tmp_path / "t"), max_batches=1).count() == 3


def test_merge_rewrites_only_the_months_it_changes(spark, tmp_path):
    from pathlib import Path

    from cartwheel.operators.tables import PartitionedTable

    rows = lambda *rows: spark.createDataFrame(rows, "id int, at int, note string, month string")
    table = PartitionedTable(spark, str(tmp_path / "t"), rows().schema, "month")
    files = lambda: {month: sorted(p.name for p in Path(table.path).glob(f"month={month}/*.parquet")) for month in ("a", "b", "c")}
    found = lambda df: sorted(tuple(r) for r in df.collect())
    assert table.rows().count() == 0
    assert found(table.merge(rows((1, 1, "x", "a"), (2, 1, None, "b")), ["id"])) == [(1, 1, "x", "a"), (2, 1, None, "b")]
    before = files()
    # A key stays in its month, and equal rows are not written again.
    merged = table.merge(rows((1, 1, "x", "a"), (2, 2, "y", "c"), (3, 1, "z", "c")), ["id"])
    assert found(merged) == [(1, 1, "x", "a"), (2, 2, "y", "b"), (3, 1, "z", "c")]
    after = files()
    assert after["a"] == before["a"] and after["b"] != before["b"]
    older = table.merge(rows((2, 1, "old", "b")), ["id"], newer=F.col("new.at") >= F.col("old.at"))
    assert found(older) == found(merged) and files() == after
    both = table.merge(rows((2, 1, "old", "b")), ["id"], newer=F.col("new.at") >= F.col("old.at"), combined={"note": F.concat("old.note", "new.note")})
    assert found(both)[1] == (2, 2, "yold", "b")


def test_versions_count_update_times_over_all_merges(spark, tmp_path):
    from cartwheel.plans.orders import merge_current_status

    def orders(*rows):
        rows = spark.createDataFrame([(1, 7, *r) for r in rows], "order_id long, customer_id long, status string, at string")
        at = F.to_timestamp_ntz("at")
        return rows.select("order_id", "customer_id", "status", at.alias("updated_at"), at.alias("ingested_at"),
                           F.to_timestamp_ntz(F.lit("2024-01-01")).alias("order_date"))

    first, second, late = ("pending", "2024-01-02"), ("complete", "2024-01-04"), ("on_hold", "2024-01-03")
    for batch, expected in (((first,), ("PENDING", 1)), ((second, first), ("COMPLETE", 2)), ((late,), ("COMPLETE", 3)), ((late,), ("COMPLETE", 3))):
        (row,) = merge_current_status(spark, orders(*batch), str(tmp_path / "t")).collect()
        assert (row.status, row.versions) == expected


def test_stored_table_keeps_few_files_in_each_partition(spark, tmp_path):
    from cartwheel.operators.tables import PartitionedTable

    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "cast(id % 5 as string) AS month")
    table = PartitionedTable(spark, str(tmp_path / "t"), rows.schema, "month")
    assert table.replace(table.rows(), rows).count() == 4000
    assert len(list((tmp_path / "t").glob("month=*/part-*.parquet"))) == 5
