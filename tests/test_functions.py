"""Parsers, text forms and fingerprints."""

import datetime as dt

from pyspark.sql import functions as F

from loadgate.functions.fingerprint import plain_row_sha2, row_sha2
from loadgate.functions.parse import date_from_text, timestamp_ntz_from_text
from loadgate.functions.text import double_to_text


def test_double_to_text():
    cases = {1.0: "1.0", 1e7: "1.0E7", 0.001: "0.001", 0.0001: "1.0E-4", 123456.789: "123456.789",
             2e23: "2.0E23", -1.5e-5: "-1.5E-5", 12345678.0: "1.2345678E7", float("nan"): "NaN"}
    for x, want in cases.items():
        assert double_to_text(x) == want, x


def test_dates_and_times(spark):
    texts = ["2019-4-1", "2019-04-01T00:00:00", "2019-02-30", "01/04/2019", "2019-04-01x", "", None,
             "2019-04-01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(date_from_text(F.col("t"))).collect()]
    assert got == [dt.date(2019, 4, 1), dt.date(2019, 4, 1), None, None, None, None, None, dt.date(2019, 4, 1)]
    ts = [r[0] for r in df.select(timestamp_ntz_from_text(F.col("t"))).collect()]
    assert ts[1] == dt.datetime(2019, 4, 1) and ts[7] == dt.datetime(2019, 4, 1, 10) and ts[0] is None


def test_fingerprint_collisions_stay_distinct(spark):
    # pairs that hash alike under a plain separator join
    df = spark.createDataFrame([("a", None), (None, "a"), ("a||b", "c"), ("a", "b||c"), ("", None), (None, "")],
                               "x string, y string")
    ours = [r[0] for r in df.select(row_sha2(df, ["x", "y"])).collect()]
    assert len(set(ours)) == 6 and all(len(h) == 64 for h in ours)
    plain = [r[0] for r in df.select(plain_row_sha2(["x", "y"])).collect()]
    assert plain[0] == plain[1] and plain[2] == plain[3]


def test_fingerprint_nan_equal_and_partition_independent(spark):
    df = spark.createDataFrame([(float("nan"), 1), (float("nan"), 1), (0.0, 2), (-0.0, 2)], "d double, k int")
    h = [r[0] for r in df.select(row_sha2(df, ["d", "k"])).collect()]
    assert h[0] == h[1] and h[2] == h[3]
    again = [r[0] for r in df.repartition(3).select(row_sha2(df, ["d", "k"])).collect()]
    assert sorted(h) == sorted(again)
