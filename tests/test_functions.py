"""Column helpers: exact ratios, averages, trimming, dates and account ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from finledger.functions import account_id_of, exact_avg, parse_period_date, pct, strip_unicode


def test_pct_rounds_once_half_away_from_zero(spark):
    rows = [
        ("1200000.00", "5200000.00", "23.08"),
        ("1500000.00", "5800000.00", "25.86"),
        ("150000.00", "1500000.00", "10.00"),
        ("150000.00", "1650000.00", "9.09"),
        ("400000.00", "2800000.00", "14.29"),
        ("1.00", "8.00", "12.50"),
        ("-1.00", "8.00", "-12.50"),
        ("1.00", "-8.00", "-12.50"),
        ("2220.00", "2500.00", "88.80"),
        ("1.00", "0.00", None),
        ("1.00", None, None),
        # 69.0549996...: rounding to six places first would give 69.06.
        ("377871.63", "547203.87", "69.05"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, want string")
    got = df.select(
        pct(F.col("a").cast("decimal(38,2)"), F.col("b").cast("decimal(38,2)")).alias("p"), "want"
    ).collect()
    for r in got:
        assert r["p"] == (Decimal(r["want"]) if r["want"] is not None else None)


def test_exact_avg_has_six_places(spark):
    df = spark.createDataFrame([("10.00", 3), ("-10.00", 3), ("0.05", 2), ("1.00", 0)], "t string, n bigint")
    got = [r[0] for r in df.select(exact_avg(F.col("t").cast("decimal(38,2)"), F.col("n"))).collect()]
    assert got == [Decimal("3.333333"), Decimal("-3.333333"), Decimal("0.025000"), None]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    df = spark.createDataFrame([(" Core\t",), (" Core Product Sales",), ("　a b ",), ("plain",), (None,)], "s string")
    got = [r[0] for r in df.select(strip_unicode(F.col("s"))).collect()]
    assert got == ["Core", "Core Product Sales", "a b", "plain", None]


def test_period_dates(spark):
    cases = [
        ("2024-01-15", dt.date(2024, 1, 15)),
        ("2024-01-15T10:30:00", dt.date(2024, 1, 15)),
        ("2024-03-01T00:00:00-08:00", dt.date(2024, 3, 1)),
        ("2024-1-5", dt.date(2024, 1, 5)),
        ("invalid-date", None),
        ("2024", None),
        ("2024-02-30", None),
        ("2024-01-15 10:30:00", None),
        ("31/01/2024", None),
        ("n/a", None),
        ("", None),
        ("2024-001-01", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_period_date(F.col("s"))).collect()]
    assert got == [want for _, want in cases]


def test_account_id_is_case_blind_and_ignores_parent(spark):
    df = spark.createDataFrame(
        [("quickbooks", "revenue", "Revenue"), ("QuickBooks", "Revenue", "REVENUE"), ("rootfi", "revenue", "Revenue")],
        "s string, t string, n string",
    )
    got = [r[0] for r in df.select(account_id_of(F.col("s"), F.col("t"), F.col("n"))).collect()]
    assert got[0] == got[1] == "5be847a878a7b99f"
    assert got[2] != got[0]


def test_recommended_session_settings():
    from finledger.session import recommended_conf

    conf = recommended_conf(1000)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) == 3000
