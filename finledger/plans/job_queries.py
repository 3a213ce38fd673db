"""Load jobs over a landing folder, writing to a warehouse on the session's shared storage.

The warehouse of each call is a new folder under the session's checkpoint
directory (``spark.checkpoint.dir``), the storage the cluster shares. The
account and source dimensions start from the landing folder's ``account_dim``
and ``source_dim``, as an earlier load left them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.functions.money import TOTAL
from finledger.operators import views
from finledger.operators.normalize import split_rejects
from finledger.operators.warehouse import check_tables
from finledger.plans import catalog, figures, jobs
from finledger.plans.document_queries import REPORT_ERROR_SQL, STATEMENT_ERROR_SQL
from finledger.plans.ledger import account_months_from_star
from finledger.plans.reference_sql import with_ledger, with_staged
from finledger.plans.star_queries import build_star
from finledger.sources.tables import read_table


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; jobs write nowhere else."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage every executor can reach")
    return folder


def new_warehouse(spark: SparkSession) -> jobs.Warehouse:
    """A new, empty warehouse under the shared folder."""
    return jobs.Warehouse(f"{shared_folder(spark).rstrip('/')}/finledger-warehouse/{uuid.uuid4().hex}")


def _seeded(spark: SparkSession, folder: str) -> jobs.Warehouse:
    wh_ = new_warehouse(spark)
    jobs.seed_dimensions(
        spark, wh_, read_table(spark, folder, "account_dim"), read_table(spark, folder, "source_dim")
    )
    return wh_


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_rules")


def load_column_reports(spark: SparkSession, folder: str) -> DataFrame:
    wh_ = _seeded(spark, folder)
    results = jobs.load_column_reports(spark, wh_, read_table(spark, folder, "pl_reports"), _rules(spark, folder))
    return jobs.results_frame(spark, results)


def load_period_statements(spark: SparkSession, folder: str) -> DataFrame:
    wh_ = _seeded(spark, folder)
    results = jobs.load_period_statements(
        spark, wh_, read_table(spark, folder, "pl_statements"), _rules(spark, folder)
    )
    return jobs.results_frame(spark, results)


def load_flat_lines(spark: SparkSession, folder: str) -> DataFrame:
    wh_ = _seeded(spark, folder)
    results = jobs.load_flat_lines(spark, wh_, read_table(spark, folder, "ledger_lines"), _rules(spark, folder))
    return jobs.results_frame(spark, results)


def load_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    wh_ = _seeded(spark, folder)
    results = jobs.load_all(
        spark,
        wh_,
        _rules(spark, folder),
        reports=read_table(spark, folder, "pl_reports"),
        statements=read_table(spark, folder, "pl_statements"),
        lines=read_table(spark, folder, "ledger_lines"),
    )
    return jobs.results_frame(spark, results)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything into a warehouse, then replace it with a fresh generation loaded from scratch."""
    first = _seeded(spark, folder)
    sources = dict(
        reports=read_table(spark, folder, "pl_reports"),
        statements=read_table(spark, folder, "pl_statements"),
        lines=read_table(spark, folder, "ledger_lines"),
    )
    jobs.load_all(spark, first, _rules(spark, folder), **sources)
    results = jobs.full_refresh(spark, first.root, _rules(spark, folder), **sources)
    return jobs.results_frame(spark, results)


RESUME_LOAD_SQL = f"""
WITH done AS (SELECT DISTINCT source_file FROM load_runs WHERE status = 'completed')
SELECT doc_id, source_file, CASE WHEN {REPORT_ERROR_SQL} IS NULL THEN 'loaded' ELSE 'quarantined' END AS outcome
FROM pl_reports WHERE source_file NOT IN (SELECT source_file FROM done)
UNION ALL
SELECT doc_id, source_file, CASE WHEN {STATEMENT_ERROR_SQL} IS NULL THEN 'loaded' ELSE 'quarantined' END
FROM pl_statements WHERE source_file NOT IN (SELECT source_file FROM done)"""


def resume_load(spark: SparkSession, folder: str) -> DataFrame:
    wh_ = _seeded(spark, folder)
    load_runs = read_table(spark, folder, "load_runs")
    jobs.seed_run_log(spark, wh_, load_runs)
    return jobs.resume(
        spark,
        wh_,
        _rules(spark, folder),
        jobs.read_run_log(spark, wh_),
        read_table(spark, folder, "pl_reports"),
        read_table(spark, folder, "pl_statements"),
    )


APPEND_FACTS_SQL = with_ledger(
    "SELECT year, 2 * count(*) AS facts, 2 * sum(amount) AS amount_total FROM ledger GROUP BY year"
)


def append_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Append the ledger's facts to an empty fact table twice and total the table per year."""
    star = build_star(
        read_table(spark, folder, "ledger_lines"),
        _rules(spark, folder),
        read_table(spark, folder, "account_dim"),
        read_table(spark, folder, "source_dim"),
    )
    path = new_warehouse(spark).path("fact_financials")
    for _ in range(2):
        jobs.append_facts(star.facts, path)
    return (
        spark.read.parquet(path)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("facts"), F.sum("amount").cast(TOTAL).alias("amount_total"))
    )


WRITE_REJECTS_SQL = with_staged(
    "SELECT source_system, count(*) AS rejects FROM ref_status "
    "WHERE status IS NOT NULL AND status <> 'zero' GROUP BY source_system"
)


def write_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed's rejects as CSV per source and count what was written, per source."""
    path = new_warehouse(spark).path("rejects")
    rejects = split_rejects(read_table(spark, folder, "ledger_lines")).withColumn("run_id", F.lit(uuid.uuid4().hex))
    jobs.write_rejects(rejects, path)
    written = jobs.read_reject_files(spark, path)
    return written.groupBy(F.col("source").alias("source_system")).agg(F.count(F.lit(1)).alias("rejects"))


RUN_AUDIT_SQL = with_staged(
    "SELECT source_system, 'completed' AS status, count(*) FILTER (WHERE status IS NULL) AS processed, "
    "count(*) FILTER (WHERE status IS NOT NULL AND status <> 'zero') AS failed, "
    "CAST(NULL AS VARCHAR) AS error_message FROM ref_status GROUP BY source_system"
)


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_audit(spark, new_warehouse(spark), read_table(spark, folder, "ledger_lines"))


def _loaded(spark: SparkSession, folder: str, wh_: jobs.Warehouse) -> jobs.Warehouse:
    """``wh_`` with the flat feed loaded; raises if the load fails."""
    jobs.check_completed(jobs.load_flat_lines(spark, wh_, read_table(spark, folder, "ledger_lines"), _rules(spark, folder)))
    return wh_


def _stored_months(spark: SparkSession, wh_: jobs.Warehouse) -> DataFrame:
    return account_months_from_star(jobs.read_facts(spark, wh_), jobs.read_accounts(spark, wh_))


def profit_loss_from_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flat feed into a warehouse, then report quarterly profit and loss from its star.

    The report reads the fact table (partitioned by year) and the account
    dimension, aggregating facts per account and month before meeting the
    dimension; it equals the report computed from the raw feed.
    """
    return views.profit_loss(_stored_months(spark, _loaded(spark, folder, _seeded(spark, folder))))


def monthly_summary_from_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary of a newly loaded warehouse; it equals that of the raw feed."""
    return views.monthly_summary(_stored_months(spark, _loaded(spark, folder, new_warehouse(spark))))


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flat feed, publish the warehouse for SQL, and count and add up every published name."""
    names = catalog.publish_views(spark, _loaded(spark, folder, new_warehouse(spark)))
    return catalog.control_totals(spark, names)


def check_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flat feed and count the stored rows that break each rule of the star schema."""
    wh_ = _loaded(spark, folder, new_warehouse(spark))
    return check_tables(jobs.read_facts(spark, wh_), jobs.read_accounts(spark, wh_), jobs.read_sources(spark, wh_), jobs.read_calendar(spark, wh_))


def _merged_documents(spark: SparkSession, folder: str) -> DataFrame:
    wh_ = new_warehouse(spark)
    figures.merge_documents(spark, wh_, read_table(spark, folder, "pl_reports"), read_table(spark, folder, "pl_statements"))
    return figures.read_figures(spark, wh_)


def merge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure of both document formats, as last reported."""
    return _merged_documents(spark, folder).drop("received_at")


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The last reported totals of both document formats side by side."""
    return figures.reconcile_sources(_merged_documents(spark, folder))
