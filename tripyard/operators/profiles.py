"""Profiles of the raw feeds: NULLs, late files, exact repeats, the cleaning funnel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import month_bucket, ntz
from tripyard.operators.joins import split_by_keys

# Trip records of the feeds are expected within this span; other pickups are junk clocks.
SPAN_START = "2019-01-01 00:00:00"
SPAN_END = "2021-01-01 00:00:00"


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, rows, nulls) for every column, from one aggregate.

    NaN is a value, not NULL.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(cols)
    ])
    return agg.select(
        F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
        F.explode(pairs).alias("_p"),
    ).select("table_name", "_p.column_name", "rows", "_p.nulls")


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every column of every raw table."""
    return reduce(DataFrame.unionByName, [null_profile(n, df) for n, df in tables.items()])


def file_month(source_file) -> F.Column:
    """First day of the month named in a monthly file name such as '..._2019-03.csv.gz'."""
    year = F.regexp_extract(source_file, r"(\d{4})-(\d{2})", 1).cast("int")
    month = F.regexp_extract(source_file, r"(\d{4})-(\d{2})", 2).cast("int")
    return F.make_date(year, month, F.lit(1))


def late_arrival_report(raw: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per monthly file: rows, rows of an earlier or later month, rows outside the span.

    raw maps a service to (raw table, its pickup time column).
    """
    parts = []
    for service, (df, ts_col) in raw.items():
        pickup_month = month_bucket(F.col(ts_col))
        named_month = file_month(F.col("source_file"))
        ts = F.col(ts_col)
        parts.append(
            df.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(pickup_month < named_month).alias("late_rows"),
                F.count_if(pickup_month > named_month).alias("early_rows"),
                F.count_if((ts < ntz(SPAN_START)) | (ts >= ntz(SPAN_END))).alias("out_of_span_rows"),
            ).select(F.lit(service).alias("service"), "source_file", "rows", "late_rows",
                     "early_rows", "out_of_span_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def exact_repeat_rows(raw: dict[str, DataFrame], ignore: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Per service: rows, distinct rows (all columns but the file), and the surplus.

    Rows whose hash no other row has are only counted. The others are compared
    whole, after a partial aggregate in each task, so a row copied a million
    times never lands whole in one task.
    """
    parts = []
    for service, df in raw.items():
        cols = [c for c in df.columns if c not in ignore]
        hashed = df.select(*cols, F.xxhash64(*cols).alias("_hash"))
        repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        suspects, single = split_by_keys(hashed, repeated, ["_hash"])
        compared = suspects.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        counted = single.agg(F.count(F.lit(1)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            compared.unionByName(counted)
            .agg(F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"))
            .select(F.lit(service).alias("service"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("surplus_rows"))
        )
    return reduce(DataFrame.unionByName, parts)


FUNNEL_STAGES = ["raw_rows", "staged_rows", "after_void_rows", "clean_rows", "distinct_trips"]


def cleaning_funnel(raw: dict[str, DataFrame], counts: DataFrame) -> DataFrame:
    """Rows per service through each cleaning stage, down to distinct trips.

    counts holds the stages after the raw rows, one row per service; a service
    without staged rows still shows its raw ones.
    """
    raw_counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("raw_rows")).select(F.lit(service).alias("taxi_type"), "raw_rows")
        for service, df in raw.items()
    ])
    stacked = counts.unionByName(raw_counts, allowMissingColumns=True)
    return stacked.groupBy("taxi_type").agg(
        *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in FUNNEL_STAGES])
