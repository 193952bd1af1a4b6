"""Instalments paid in parts and parcels between stations, on small made-up rows."""

from datetime import datetime

from riskframe.operators.parcels import station_leg_times
from riskframe.operators.settlement import INSTALMENT, installment_settlement

PAYMENT = ("SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
           "DAYS_INSTALMENT double, AMT_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_PAYMENT double")


def settle(spark, payments, due_day=-30.0, due=100.0):
    rows = [(1, 1, 1.0, 1, due_day, due, day, amount) for day, amount in payments]
    (r,) = installment_settlement(spark.createDataFrame(rows, PAYMENT)).drop(*INSTALMENT).collect()
    return tuple(r)


def test_settled_by_the_payment_that_completes_it(spark):
    assert settle(spark, [(-35.0, 40.0), (-28.0, 60.0), (-20.0, 10.0)]) == (110.0, -28.0, 2.0, 0.0)


def test_repeated_payments_and_payments_of_one_day_add_up(spark):
    assert settle(spark, [(-40.0, 25.0)] * 4) == (100.0, -40.0, -10.0, 0.0)


def test_payments_without_day_or_amount(spark):
    assert settle(spark, [(None, 100.0), (-10.0, None)]) == (100.0, None, None, 0.0)
    assert settle(spark, [(-10.0, 30.0)]) == (30.0, None, None, 70.0)


def test_unknown_instalment_stays_unknown(spark):
    assert settle(spark, [(-10.0, 30.0), (-9.0, 1.0)], due=None) == (31.0, None, None, None)
    assert settle(spark, [(-10.0, 100.0)], due_day=None) == (100.0, -10.0, None, 0.0)


def test_legs_start_at_the_last_scan_of_a_station(spark):
    def at(hour, day=1):
        return datetime(2024, 3, day, hour)

    scans = [("p", at(8), "A"), ("p", at(9), "A"), ("p", at(10), None), ("p", at(12), "B"), ("p", at(13), "A"),
             ("q", at(23), "A"), ("q", at(4, 2), "B"), ("r", at(1), "A"), (None, at(2), "B"), ("", at(3), "B"), ("s", at(1), "a"), ("s", at(2), "")]
    legs = station_leg_times(spark.createDataFrame(scans, "order_id string, time timestamp_ntz, stationName string"))
    assert sorted(map(tuple, legs.collect())) == [("A", "B", 2, 2, 4.0, 4.0, 4.8), ("B", "A", 1, 1, 1.0, 1.0, 1.0)]
