import gzip
import os

import pytest
from tripyard.sources.drift import read_drifting_parquet

# Made-up for-hire records for the tests; the second file lists its columns in another order.
HEADER_A = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
FILE_A = ["B00001,2019-01-01 10:00:00,2019-01-01 10:30:00,5.0,,1,B00001",
          "B00002,2019-01-02 11:00:00,,,7.0,,\"B00002 / B00003 NOTE, WITH COMMA\""]
HEADER_B = "Affiliated_base_number,SR_Flag,DOlocationID,PUlocationID,dropOff_datetime,pickup_datetime,dispatching_base_num"
FILE_B = ["B00009,,3.0,4.0,2019-02-01 09:10:00,2019-02-01 09:00:00,b00009 "]


def _write(folder, name, header, lines):
    with gzip.open(os.path.join(folder, name), "wt") as fh:
        fh.write("\n".join([header] + lines) + "\n")


def test_drifting_parquet_widens_back_and_fills_missing(spark, scratch):
    a = spark.createDataFrame([(1, 2.5)], "PUlocationID bigint, extra double")
    b = spark.createDataFrame([(7.0,)], "PUlocationID double")
    a.coalesce(1).write.parquet(os.path.join(scratch, "a"))
    b.coalesce(1).write.parquet(os.path.join(scratch, "b"))
    df = read_drifting_parquet(spark, scratch, [("PUlocationID", "bigint"), ("extra", "double")])
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.5), (7, None)]
