"""Load jobs: counts, rejects, fact layout, stable keys, isolation, refresh and resume."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from finledger.operators.normalize import normalize_lines, split_rejects
from finledger.plans import jobs
from finledger.plans.job_queries import new_warehouse
from finledger.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _seeded(spark, folder):
    wh_ = new_warehouse(spark)
    jobs.seed_dimensions(spark, wh_, read_table(spark, folder, "account_dim"), read_table(spark, folder, "source_dim"))
    return wh_


def _facts(spark, wh_):
    return jobs.read_facts(spark, wh_)


def test_flat_load_counts_rejects_and_layout(spark, folder):
    wh_ = _seeded(spark, folder)
    lines = read_table(spark, folder, "ledger_lines")
    rules = read_table(spark, folder, "category_rules")
    results = jobs.load_flat_lines(spark, wh_, lines, rules)
    by_source = {r["source_system"]: r for r in results}
    accepted = {
        r[0]: r[1]
        for r in normalize_lines(lines, rules).groupBy("source_system").count().collect()
    }
    rejected = {r[0]: r[1] for r in split_rejects(lines).groupBy("source_system").count().collect()}
    assert {k: v["records_processed"] for k, v in by_source.items()} == accepted
    assert {k: v["records_failed"] for k, v in by_source.items() if v["records_failed"]} == rejected
    assert all(r["status"] == "completed" for r in results)
    assert len({r["run_id"] for r in results}) == len(results)
    zeros = lines.where(F.col("amount") == 0).count()
    assert sum(accepted.values()) + sum(rejected.values()) + zeros == lines.count()

    facts = _facts(spark, wh_)
    assert facts.count() == sum(accepted.values())
    assert facts.select("fact_key").distinct().count() == facts.count()
    local = wh_.path("fact_financials").removeprefix("file:")
    loads = [d for d in os.listdir(local) if not d.startswith(("_", "."))]
    assert len(loads) == 1
    years = os.listdir(f"{local}/{loads[0]}")
    assert any(y.startswith("year=") for y in years)
    keys = facts.agg(F.min("fact_key"), F.max("fact_key")).first()
    assert keys[0] >= 1 and keys[1] <= lines.count()

    written = jobs.read_rejects(spark, wh_)
    assert {r[0]: r[1] for r in written.groupBy("source").count().collect()} == rejected
    assert written.where(F.col("error_type").isNull()).count() == 0

    log = jobs.read_run_log(spark, wh_)
    assert log.where(F.col("status") == "started").count() == len(results)
    assert jobs.current_runs(spark, wh_).where(F.col("status") == "completed").count() == len(results)


def test_second_load_keeps_keys_and_duplicates_facts(spark, folder):
    wh_ = _seeded(spark, folder)
    lines = read_table(spark, folder, "ledger_lines")
    rules = read_table(spark, folder, "category_rules")
    jobs.load_flat_lines(spark, wh_, lines, rules)
    first = jobs.read_accounts(spark, wh_).select("account_id", "account_key")
    first_rows = set(first.collect())
    facts_once = _facts(spark, wh_).count()
    jobs.load_flat_lines(spark, wh_, lines, rules)
    second = jobs.read_accounts(spark, wh_).select("account_id", "account_key")
    assert set(second.collect()) == first_rows
    assert second.select("account_key").distinct().count() == second.count()
    existing = read_table(spark, folder, "account_dim").select("account_id", "account_key")
    assert set(existing.collect()) <= first_rows
    assert _facts(spark, wh_).count() == 2 * facts_once
    assert _facts(spark, wh_).select("fact_key").distinct().count() == 2 * facts_once


def test_failing_source_does_not_stop_the_others(spark, folder):
    wh_ = _seeded(spark, folder)
    rules = read_table(spark, folder, "category_rules")
    broken = read_table(spark, folder, "pl_reports").drop("body")
    results = jobs.load_all(
        spark, wh_, rules, reports=broken, statements=read_table(spark, folder, "pl_statements"),
        lines=read_table(spark, folder, "ledger_lines"),
    )
    assert results[0]["source_system"] == "quickbooks" and results[0]["status"] == "failed"
    assert results[0]["error_message"]
    assert all(r["status"] == "completed" for r in results[1:-1])
    assert {r["source_system"] for r in results[1:-1]} >= {"rootfi", "quickbooks", "ledgerbridge"}
    assert results[-1]["source_system"] == "total" and results[-1]["status"] == "failed"
    total = results[-1]
    assert total["records_processed"] == sum(r["records_processed"] or 0 for r in results[:-1])


def test_full_refresh_replaces_everything(spark, folder):
    wh_ = _seeded(spark, folder)
    rules = read_table(spark, folder, "category_rules")
    sources = dict(statements=read_table(spark, folder, "pl_statements"))
    jobs.load_all(spark, wh_, rules, **sources)
    jobs.load_all(spark, wh_, rules, **sources)
    jobs.full_refresh(spark, wh_.root, rules, **sources)
    fresh = jobs.open_warehouse(spark, wh_.root)
    jobs.full_refresh(spark, wh_.root, rules, **sources)
    again = jobs.open_warehouse(spark, wh_.root)
    assert wh_.generation < fresh.generation < again.generation
    cols = ["account_key", "period_start_key", "amount", "currency", "source_record_id"]
    one = _facts(spark, fresh).select(*cols).collect()
    two = _facts(spark, again).select(*cols).collect()
    assert sorted(one) == sorted(two)
    assert _facts(spark, wh_).count() == 2 * len(one)
    keys = jobs.read_accounts(spark, fresh)
    assert keys.agg(F.min("account_key")).first()[0] == 1


def test_resume_skips_completed_files(spark, folder):
    wh_ = _seeded(spark, folder)
    rules = read_table(spark, folder, "category_rules")
    reports = read_table(spark, folder, "pl_reports")
    statements = read_table(spark, folder, "pl_statements")
    load_runs = read_table(spark, folder, "load_runs")
    done = {r[0] for r in jobs.done_files(load_runs).collect()}
    outcome = jobs.resume(spark, wh_, rules, load_runs, reports, statements)
    files = {r.source_file for r in outcome.collect()}
    assert not files & done
    all_files = {r[0] for r in reports.select("source_file").union(statements.select("source_file")).collect()}
    assert files == all_files - done
    loaded = {r.source_file for r in outcome.where(F.col("outcome") == "loaded").collect()}
    completed = {
        r.source_file for r in jobs.current_runs(spark, wh_).where(F.col("status") == "completed").collect()
    }
    assert loaded == completed


def test_batch_replay_replaces_its_own_output(spark, folder):
    wh_ = _seeded(spark, folder)
    rules = read_table(spark, folder, "category_rules")
    reports = read_table(spark, folder, "pl_reports")
    batch = f"replay-{uuid.uuid4().hex}"
    first = jobs.load_column_reports(spark, wh_, reports, rules, batch=batch)
    count = _facts(spark, wh_).count()
    rejects = jobs.read_rejects(spark, wh_).count()
    assert rejects == first[0]["records_failed"] > 0
    second = jobs.load_column_reports(spark, wh_, reports, rules, batch=batch)
    assert _facts(spark, wh_).count() == count
    assert jobs.read_rejects(spark, wh_).count() == rejects
    assert [r["run_id"] for r in first] == [r["run_id"] for r in second]


def test_published_views_answer_sql(spark, folder):
    from finledger.plans.catalog import publish_views
    from finledger.plans.ledger_reports import profit_loss

    wh_ = new_warehouse(spark)
    jobs.load_flat_lines(spark, wh_, read_table(spark, folder, "ledger_lines"), read_table(spark, folder, "category_rules"))
    names = publish_views(spark, wh_)
    assert {"fact_financials", "dim_account", "v_profit_loss", "v_ai_financial_data"} <= set(names)
    got = spark.sql("SELECT * FROM v_profit_loss WHERE year = :year", args={"year": 2024}).collect()
    want = [r for r in profit_loss(spark, folder).collect() if r.year == 2024]
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    wide = spark.sql("SELECT count(*), count(DISTINCT fact_key) FROM v_ai_financial_data").first()
    assert wide[0] == wide[1] == spark.table("fact_financials").count()
