"""Loads that fail: nothing is lost, nothing half-done is served, and the run log says so."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finledger.plans import commits, jobs
from finledger.plans.job_queries import new_warehouse
from finledger.sources.tables import read_table
from finledger.streaming import ingest


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def rules(spark, folder):
    return read_table(spark, folder, "category_rules")


def fail_once(monkeypatch):
    """Make the next load stop after its lines are staged."""
    real, calls = jobs._write_outcome, []

    def load(*args):
        calls.append(1)
        if len(calls) == 1:
            raise OSError("storage is away")
        return real(*args)

    monkeypatch.setattr(jobs, "_write_outcome", load)


def test_stream_loads_a_failed_batch_again(spark, folder, rules, monkeypatch):
    statements = read_table(spark, folder, "pl_statements")
    landed = new_warehouse(spark).path("landing")
    statements.repartition(2).write.parquet(f"{landed}/statements")
    statements.limit(0).write.parquet(f"{landed}/reports")
    wh_ = new_warehouse(spark)
    fail_once(monkeypatch)

    def run():
        ingest.ingest_documents(spark, wh_, rules, f"{landed}/reports", f"{landed}/statements", f"{landed}/checkpoint", 10)

    with pytest.raises(Exception, match="runs failed"):
        run()
    run()
    batch = jobs.load_period_statements(spark, new_warehouse(spark), statements, rules)
    totals = {r.source_system: (r.records_processed, r.records_failed) for r in ingest.stream_totals(spark, wh_).collect()}
    assert totals["rootfi"] == (batch[0]["records_processed"], batch[0]["records_failed"])


STEPS = [(jobs, "_stage"), (jobs, "write_rejects"), (jobs, "staged_accounts"), (jobs.wh, "extended_calendar"), (jobs.wh, "build_facts"), (commits, "commit")]


@pytest.mark.parametrize("module, step", STEPS, ids=[s for _, s in STEPS])
def test_a_load_that_fails_anywhere_leaves_no_facts(spark, folder, rules, monkeypatch, module, step):
    wh_ = new_warehouse(spark)
    lines = read_table(spark, folder, "ledger_lines")

    def fail(*args, **kwargs):
        raise OSError("storage is away")

    with monkeypatch.context() as broken:
        broken.setattr(module, step, fail)
        assert {r["status"] for r in jobs.load_flat_lines(spark, wh_, lines, rules)} == {"failed"}
    log = jobs.read_run_log(spark, wh_).groupBy("run_id").agg(F.sort_array(F.collect_list("status")).alias("s")).collect()
    assert log and all(r.s == ["failed", "started"] for r in log)
    assert jobs.read_facts(spark, wh_).count() == 0
    results = jobs.load_flat_lines(spark, wh_, lines, rules)
    assert jobs.read_facts(spark, wh_).count() == sum(r["records_processed"] for r in results) > 0


def test_of_two_loads_at_once_the_second_builds_on_the_first(spark, folder, rules, monkeypatch):
    wh_ = new_warehouse(spark)
    lines = read_table(spark, folder, "ledger_lines").limit(500)
    real, raced = commits.commit, []

    def overtaken(*args):
        if not raced:
            raced.append(1)
            jobs.load_flat_lines(spark, wh_, lines, rules)
        return real(*args)

    monkeypatch.setattr(commits, "commit", overtaken)
    results = jobs.load_flat_lines(spark, wh_, lines, rules)
    facts, accounts = jobs.read_facts(spark, wh_), jobs.read_accounts(spark, wh_)
    assert facts.count() == facts.select("fact_key").distinct().count() == 2 * sum(r["records_processed"] for r in results)
    assert accounts.count() == accounts.select("account_id").distinct().count() == accounts.select("account_key").distinct().count()


def test_failed_refresh_leaves_the_warehouse_current(spark, folder, rules, monkeypatch):
    wh_ = new_warehouse(spark)
    sources = dict(statements=read_table(spark, folder, "pl_statements"))
    jobs.load_all(spark, wh_, rules, **sources)
    fail_once(monkeypatch)
    assert jobs.full_refresh(spark, wh_.root, rules, **sources)[-1]["status"] == "failed"
    assert jobs.open_warehouse(spark, wh_.root) == wh_
    assert jobs.full_refresh(spark, wh_.root, rules, **sources)[-1]["status"] == "completed"
    assert jobs.open_warehouse(spark, wh_.root).generation == 2


def test_resume_reports_a_failed_load(spark, folder, rules, monkeypatch):
    fail_once(monkeypatch)
    reports = read_table(spark, folder, "pl_reports").limit(2)
    statements = read_table(spark, folder, "pl_statements").limit(2)
    with pytest.raises(RuntimeError, match="storage is away"):
        jobs.resume(spark, new_warehouse(spark), rules, read_table(spark, folder, "load_runs").limit(0), reports, statements)


def test_documents_without_a_body_column_are_a_logged_failure(spark, folder, rules):
    wh_ = new_warehouse(spark)
    results = jobs.load_column_reports(spark, wh_, read_table(spark, folder, "pl_reports").drop("body"), rules)
    assert [r["status"] for r in results] == ["failed"]
    log = jobs.read_run_log(spark, wh_).orderBy("id").collect()
    assert [r.status for r in log] == ["started", "failed"]
    assert "body" in log[1].error_message


def test_rejects_keep_raw_values(spark):
    name = '  "Rent", north\t\nblock '
    row = {c: None for c in jobs.REJECT_COLUMNS} | {"account_name": name, "source_system": "feed", "amount": 1.5, "run_id": "r"}
    types = {"line_id": "long", "amount": "double"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in row)
    path = new_warehouse(spark).path("rejects")
    jobs.write_rejects(spark.createDataFrame([tuple(row.values())], schema), path)
    assert [r.account_name for r in jobs.read_reject_files(spark, path).collect()] == [name]
    assert jobs.read_reject_files(spark, path).where(F.col("amount") == 1.5).count() == 1
