"""Streaming jobs against batch equivalents, and sketch accuracy."""

import math
from loadgate.operators.shape import flatten_documents
from loadgate.plans.estimates import approx_temperature_quantiles, approx_unique_value_count
from loadgate.plans.ingestion import landing_to_bronze
from loadgate.plans.tables import table
from loadgate.streaming.orderlines import orderlines_stream_bronze


def multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_stream_bronze_equals_batch_bronze(spark, sf001):
    assert multiset(orderlines_stream_bronze(spark, sf001)) == multiset(landing_to_bronze(spark, sf001))


def test_distinct_estimate_within_five_percent(spark, sf001):
    row = approx_unique_value_count(spark, sf001).collect()[0]
    exact = table(spark, sf001, "reading_docs").select("ReadingID").where("ReadingID IS NOT NULL").distinct().count()
    assert abs(row.approx_distinct - exact) <= 0.05 * exact
    assert row.exact_rows == table(spark, sf001, "reading_docs").count()


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.vehicle: r for r in approx_temperature_quantiles(spark, sf001).collect()}
    values = {}
    for r in table(spark, sf001, "reading_docs").select("VehicleRegistration", "Temperature").collect():
        v = (r.VehicleRegistration or "").strip(" ").upper()
        t = r.Temperature
        if v and t is not None and not math.isnan(t):
            values.setdefault(v, []).append(t)
    assert set(got) == set(values)
    for vehicle, temps in values.items():
        temps.sort()
        n = len(temps)
        tol = max(1, math.floor(0.01 * n))
        row = got[vehicle]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(temps) if x == value]
            assert any(abs(k - target) <= tol for k in ranks), (vehicle, q)
