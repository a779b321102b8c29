"""Jobs without an exact SQL statement: the distinct-count sketch is checked against
the exact count, the generators against their laws."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from vigil.operators.generate import generate_panel_events, generate_table
from vigil.plans import counts
from vigil.schemas import DEMO_ORDERS_TABLE, PANEL_EVENT_FIELDS


def test_daily_installation_estimate_within_five_percent(spark, medium):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {r.day: r.installations for r in counts.approx_tracked_installations(spark, medium).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    con = duckdb.connect()
    exact = dict(con.execute(
        "SELECT (\"timestamp\" AT TIME ZONE 'UTC')::DATE, count(DISTINCT key) "
        f"FROM '{medium}/panel_events.parquet' GROUP BY 1").fetchall())
    rows = dict(con.execute(
        f"SELECT (\"timestamp\" AT TIME ZONE 'UTC')::DATE, count(*) FROM '{medium}/panel_events.parquet' GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for day, estimate in got.items():
        assert abs(estimate - exact[day]) <= 0.05 * exact[day]
        assert estimate <= 1.05 * rows[day]


def test_generated_events_follow_their_laws(spark):
    a = generate_panel_events(spark, 20_000, rate=50, id_min=1, id_max=101, seed=3)
    b = generate_panel_events(spark, 20_000, rate=50, id_min=1, id_max=101, seed=3)
    assert a.exceptAll(b).count() == 0
    assert a.columns == ["seq", "ts", "key", *PANEL_EVENT_FIELDS]
    ids = a.groupBy(F.col("sdKey.idInstallation").alias("id")).count().collect()
    assert all(1 <= r.id < 101 for r in ids)
    # Chi-square over 100 equally likely ids; the 0.001 critical value for 99 dof is 148.2.
    expected = 20_000 / 100
    chi2 = sum((r["count"] - expected) ** 2 / expected for r in ids) + expected * (100 - len(ids))
    assert chi2 < 148.2
    last = a.filter("seq = 19999").first()
    assert last.sdKey.timestampEvent - a.filter("seq = 0").first().sdKey.timestampEvent == 399_980
    assert last.key == f"ESP_{last.sdKey.idInstallation}"
    hot = generate_panel_events(spark, 1000, id_min=7, id_max=8)
    assert hot.select("key").distinct().collect()[0].key == "ESP_7"


def test_generated_demo_rows_are_typed_non_null_and_seeded(spark):
    a = generate_table(spark, DEMO_ORDERS_TABLE, 5000, seed=1)
    b = generate_table(spark, DEMO_ORDERS_TABLE, 5000, seed=2)
    assert a.schema == DEMO_ORDERS_TABLE or [f.dataType for f in a.schema] == [f.dataType for f in DEMO_ORDERS_TABLE]
    nulls = a.filter(F.col("order_number").isNull() | F.col("price").isNull() | F.col("buyer").isNull()
                     | F.col("buyer.first_name").isNull() | F.col("buyer.last_name").isNull()
                     | F.col("order_time").isNull())
    assert a.count() == 5000 and nulls.count() == 0
    assert a.exceptAll(generate_table(spark, DEMO_ORDERS_TABLE, 5000, seed=1)).count() == 0
    assert a.exceptAll(b).count() > 4900
