import os

import pytest
from pyspark.sql import functions as F

from tripyard.operators import marts
from tripyard.plans.warehouse import publish_table
from tripyard.sources.releases import ReleaseConflict, TableStore, partition_folder
from tripyard.sources.sinks import ContractError, contract_violations


def _mart(spark):
    schema = marts.monthly_revenue_schema()
    return spark.createDataFrame([], schema)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _write(store, name, df, *how):
    with store.release() as release:
        return release.write(name, df, *how)


def _merge(store, batch):
    with store.release() as release:
        return release.merge("t", batch, ["k"], ["part"])


def test_contract_accepts_exact_columns_in_any_order(spark, scratch):
    mart = _mart(spark)
    shuffled = mart.select(*reversed(mart.columns))
    out = publish_table(TableStore(spark, scratch), "mart", shuffled, marts.monthly_revenue_schema())
    assert out.columns == mart.columns


@pytest.mark.parametrize("change", ["extra", "missing", "retyped"])
def test_contract_rejects_and_leaves_old_table(spark, scratch, change):
    store = TableStore(spark, scratch)
    good = _mart(spark)
    publish_table(store, "mart", good, marts.monthly_revenue_schema())
    before = os.listdir(os.path.join(scratch, "mart"))
    bad = {
        "extra": good.withColumn("surprise", F.lit(1)),
        "missing": good.drop("total_trips"),
        "retyped": good.withColumn("total_revenue", F.col("total_revenue").cast("double")),
    }[change]
    assert contract_violations(bad, marts.monthly_revenue_schema())
    with pytest.raises(ContractError):
        publish_table(store, "mart", bad, marts.monthly_revenue_schema())
    assert os.listdir(os.path.join(scratch, "mart")) == before and store.current().number == 1


def test_merge_replaces_keys_keeps_others_and_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    _merge(store, spark.createDataFrame(
        [("a", "p1", 1), ("a", "p1", 1), ("b", "p1", 2), ("c", "p2", 3), (None, "p2", 5)], "k string, part string, v int"))
    batch = spark.createDataFrame([("a", "p1", 10), ("d", "p/3", 4), (None, "p2", 6)], "k string, part string, v int")
    once = _rows(_merge(store, batch))
    assert once == sorted([("a", "p1", 10), ("b", "p1", 2), ("c", "p2", 3), ("d", "p/3", 4), (None, "p2", 6)], key=str)
    assert _rows(_merge(store, batch)) == once == _rows(store.read("t"))


def test_write_drops_old_partitions(spark, scratch):
    store = TableStore(spark, scratch)
    _write(store, "t", spark.createDataFrame([(1, "x"), (2, "y")], "v int, p string"), ["p"])
    _write(store, "t", spark.createDataFrame([(3, "z")], "v int, p string"), ["p"])
    assert _rows(store.read("t")) == [(3, "z")]
    assert _write(store, "t", spark.createDataFrame([], "v int, p string"), ["p"]).count() == 0
    assert store.read("t").columns == ["v", "p"]


def test_merge_reads_and_writes_only_touched_partitions(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(str(i), f"p{i % 5}", i) for i in range(50)], "k string, part string, v int")
    _merge(store, rows)
    before = store.current().tables["t"]["folders"]
    files = [f for folder in before for f in os.listdir(os.path.join(scratch, "t", folder)) if f.endswith(".parquet")]
    assert len(files) == 5
    merged = _merge(store, rows.where("v = 7").withColumn("v", F.lit(700)))
    assert merged.where("v = 700").count() == 1 and merged.count() == 50
    after = store.current().tables["t"]["folders"]
    assert [f.split("/")[1] for f in set(before) - set(after)] == ["part=p2"] and len(after) == 5
    new = os.path.join(scratch, "t", *set(after) - set(before))
    assert spark.read.parquet(new).count() == 10  # every row of the partition once


def test_a_failed_load_leaves_the_last_release(spark, scratch):
    store = TableStore(spark, scratch)
    with store.release() as release:
        release.write("a", spark.range(3))
        release.write("b", spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        with store.release() as release:
            assert release.write("a", spark.range(4)).count() == 4
            assert store.read("a").count() == 3
            release.write("b", broken)
    assert (store.read("a").count(), store.read("b").count(), store.current().number) == (3, 3, 1)
    assert all(len(os.listdir(os.path.join(scratch, name))) == 1 for name in "ab")  # nothing of the failed load stays


def test_a_second_writer_gets_an_error(spark, scratch):
    store = TableStore(spark, scratch)
    _write(store, "t", spark.range(1))
    with pytest.raises(ReleaseConflict):
        with store.release() as slow:
            slow.write("t", spark.range(2))
            _write(store, "t", spark.range(3))
    assert store.read("t").count() == 3 and not [f for f in os.listdir(os.path.join(scratch, "_releases")) if "draft" in f]


def test_replaced_partitions_can_go(spark, scratch):
    store = TableStore(spark, scratch)
    parts = ["x", None, "a b=c", "2019-01-01"]
    _write(store, "t", spark.createDataFrame([(i, p) for i, p in enumerate(parts)], "v int, p string"), ["p"])
    assert sorted(f.split("/")[1] for f in store.current().tables["t"]["folders"]) == sorted(
        partition_folder(["p"], (p,)) for p in parts)
    with store.release() as release:
        release.replace_partitions("t", spark.createDataFrame([(9, "x")], "v int, p string"),
                                   spark.createDataFrame([(p,) for p in parts[:3]], "p string"))
    assert _rows(store.read("t")) == [(3, "2019-01-01"), (9, "x")]


def test_lookups_skip_files_by_bloom_filter(spark, scratch):
    import pyarrow.parquet as pq

    store = TableStore(spark, scratch)
    _write(store, "t", spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("key")), None, ["key"])
    [folder] = os.listdir(os.path.join(scratch, "t"))
    [file] = [f for f in os.listdir(os.path.join(scratch, "t", folder)) if f.endswith(".parquet")]
    plain = os.path.join(scratch, "plain")
    store.read("t").coalesce(1).write.parquet(plain)
    size = lambda path: sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    assert size(os.path.join(scratch, "t", folder)) > size(plain) + 10_000  # the filter's own bytes
    assert pq.ParquetFile(os.path.join(scratch, "t", folder, file)).metadata.num_rows == 20_000
    assert store.read("t").where(F.col("key") == F.md5(F.lit("7"))).count() == 1
    _write(store, "small", spark.range(5).select(F.col("id").cast("string").alias("key")), None, ["key"])
    [folder] = os.listdir(os.path.join(scratch, "small"))
    assert size(os.path.join(scratch, "small", folder)) < 5_000


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_rows_without_a_key_are_found_whatever_the_filter_lets_through(spark, monkeypatch, bits):
    from tripyard.operators import joins

    monkeypatch.setattr(joins.split_by_keys, "__defaults__", (bits,))
    rows = spark.createDataFrame([(None if i % 10 == 0 else i % 90, i) for i in range(300)], "k int, v int")
    keys = spark.createDataFrame([(None,), (3,), (3,), (77,), (500,)], "k int")
    left = joins.without_keys(rows, keys, ["k"])
    assert _rows(left) == _rows(rows.where("k is not null and k not in (3, 77)"))


def test_merge_shuffles_no_whole_stored_row_that_stays(spark, scratch, monkeypatch):
    from tripyard.sources import releases

    store = TableStore(spark, scratch)
    rows = spark.range(100).selectExpr("id as k", "id % 2 as part", "id as v")
    _merge(store, rows)
    gathered, seen = releases.gathered, []
    monkeypatch.setattr(releases, "gathered", lambda df, by: seen.append(df.count()) or gathered(df, by))
    merged = _merge(store, rows.where("k < 2").selectExpr("k", "part", "-1L as v"))
    assert seen == [2] and merged.count() == 100 and merged.where("v = -1").count() == 2
