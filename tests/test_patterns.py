"""Outliers, gaps and forecasts against plain versions."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from finledger.operators import patterns
from finledger.operators.normalize import accepted_lines
from finledger.plans import pattern_queries
from finledger.sources.tables import read_table


def test_outliers_match_a_plain_version(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        lines = {r.line_id: r for r in accepted_lines(read_table(spark, folder, "ledger_lines")).collect()}
        groups = {}
        for r in lines.values():
            groups.setdefault((r.account_id, r.currency), []).append(float(r.amount))
        expected = {}
        for i, r in lines.items():
            amounts = groups[r.account_id, r.currency]
            spread = statistics.pstdev(amounts)
            if spread and abs(float(r.amount) - statistics.fmean(amounts)) > 3 * spread:
                expected[i] = (float(r.amount) - statistics.fmean(amounts)) / spread
        found = {r.line_id: r.score for r in pattern_queries.flag_outlier_lines(spark, folder).collect()}
        assert found.keys() == expected.keys() and all(abs(found[i] - expected[i]) < 1e-6 for i in found)


def test_repeated_lines_count_once(spark):
    rows = [(i, "a", "USD", None, 5.0) for i in range(20)] + [(99, "a", "USD", None, 500.0)] * 30
    lines = spark.createDataFrame(rows, "line_id long, account_id string, currency string, period_start date, amount double")
    assert [r.line_id for r in patterns.flag_outlier_lines(lines).collect()] == [99]


def test_gaps_of_random_months(spark):
    chosen = random.Random(1)
    active = {str(a): sorted({chosen.randrange(2023 * 12, 2026 * 12) for _ in range(chosen.randrange(1, 20))}) for a in range(40)}
    active["example"] = [2023 * 12 + 10, 2024 * 12, 2024 * 12 + 3]
    rows = [(a, a, "expense", m // 12, m % 12 + 1) for a, months in active.items() for m in months for _ in range(2)]
    found = {r.account_id: r for r in patterns.account_gaps(spark.createDataFrame(rows, "account_id string, account_name string, account_type string, year int, month int")).collect()}
    for a, months in active.items():
        missing = [m not in months for m in range(months[0], months[-1] + 1)]
        longest = max(map(len, "".join("x" if m else " " for m in missing).split(" ")))
        assert (found[a].active_months, found[a].missing_months, found[a].longest_gap) == (len(months), sum(missing), longest)
        assert found[a].first_month == f"{months[0] // 12}-{months[0] % 12 + 1:02d}"
    assert (found["example"].active_months, found["example"].missing_months, found["example"].longest_gap) == (3, 3, 2)


def test_forecast_beats_the_year_before_on_a_held_out_year(spark, data_root):
    found = pattern_queries.forecast_monthly_totals(spark, f"{data_root}/sf0.1").collect()
    assert len(found) == 12 * len({r.account_type for r in found}) and {r.year for r in found} == {2027}
    errors = {r.account_type: (r.mean_error, r.repeat_error) for r in found}
    assert sum(e[0] for e in errors.values()) < sum(e[1] for e in errors.values())


def test_forecast_knows_the_season(spark):
    chosen = random.Random(2)
    rows = [("revenue", y, m, 1000 + (600 if m == 12 else 0) + chosen.uniform(-50, 50), 10) for y in range(2020, 2026) for m in range(1, 13)]
    months = spark.createDataFrame(rows + [("revenue", 2099, 1, 5.0, 0)], "account_type string, year int, month int, total double, lines int")
    found = {r.year_month: r for r in patterns.forecast_monthly_totals(months).collect()}
    assert found["2026-12"].forecast > 1350 and found["2026-06"].forecast < 1100
    assert patterns.forecast_monthly_totals(months.where(F.lit(False))).count() == 0
