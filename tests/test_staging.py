from datetime import datetime
from decimal import Decimal

from tripyard.operators import staging
from tripyard.schemas import RAW_GREEN_COLUMNS, RAW_YELLOW_COLUMNS, TRIP_COLUMNS, struct


def _yellow(spark, rows):
    return spark.createDataFrame(rows, struct(RAW_YELLOW_COLUMNS))


def _green(spark, rows):
    return spark.createDataFrame(rows, struct(RAW_GREEN_COLUMNS))


# Made-up meter records for the tests.
T0, T1 = datetime(2020, 2, 1, 8, 0, 0), datetime(2020, 2, 1, 8, 20, 0)
YELLOW = [
    (2, T0, T1, "N ", 1, 186, 7, 1, 2.5, 11.5, 0.5, 0.5, 2.0, 0.0, 0.3, 17.3, 1, 2.5),
    (None, T0, T1, None, None, 186, 7, None, 1.0, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 5.8, None, None),
]
GREEN = [(1, T0, T1, "n", 1, 97, 7, 2, 1.2345, 6.0, 0.5, 0.5, 1.0, 0.0, None, 0.3, 8.3, 2, 1, None)]


def test_stage_yellow_constants_and_column_order(spark):
    staged = staging.stage_yellow(_yellow(spark, YELLOW))
    assert staged.columns[-4:] == ["improvement_surcharge", "total_amount", "payment_type", "ehail_fee"]
    rows = staged.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.trip_type, r.ehail_fee, r.store_and_fwd_flag) == (1, 0, "N ")
    assert r.total_amount == Decimal("17.300")


def test_stage_green_rounds_half_up_to_three_places(spark):
    r = staging.stage_green(_green(spark, GREEN)).first()
    # Half up on the written value 1.2345.
    assert r.trip_distance == Decimal("1.235")
    assert r.store_and_fwd_flag == "n" and r.ehail_fee is None
    assert [f.dataType.simpleString() for f in staging.stage_green(_green(spark, GREEN)).schema.fields] == [
        t.replace("bigint", "int") for _, t in TRIP_COLUMNS]


def test_union_by_name_and_by_position(spark):
    green = staging.stage_green(_green(spark, GREEN))
    yellow = staging.stage_yellow(_yellow(spark, YELLOW))
    by_name = {r.taxi_type: r for r in staging.union_trips(green, yellow).collect()}
    by_pos = {r.taxi_type: r for r in staging.union_trips_positional(green, yellow).collect()}
    assert by_name["green"] == by_pos["green"]
    y_name, y_pos = by_name["yellow"], by_pos["yellow"]
    assert y_name.total_amount == Decimal("17.300") and y_name.payment_type == 1
    # The positional union shifts yellow's last four columns.
    assert y_pos.ehail_fee == Decimal("0.300")
    assert y_pos.improvement_surcharge == Decimal("17.300")
    assert y_pos.total_amount == Decimal("1.000")
    assert y_pos.payment_type == 0


def test_stage_fhv_keeps_text_and_drops_missing_bases(spark):
    from tripyard.schemas import RAW_FHV_COLUMNS

    rows = [("b00001 ", T0, None, 5.0, None, 1, "B00001"), (None, T0, T1, 1.0, 2.0, None, None)]
    staged = staging.stage_fhv(spark.createDataFrame(rows, struct(RAW_FHV_COLUMNS))).collect()
    assert len(staged) == 1
    r = staged[0]
    assert (r.dispatching_base_num, r.pickup_location_id, r.dropoff_location_id, r.sr_flag) == ("b00001 ", 5, None, "1")
