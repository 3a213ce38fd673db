"""Load jobs: raw lines and documents into a Parquet star schema with rejects and a run log.

A warehouse is a folder on shared storage:

``fact_financials/``   facts, partitioned by ``year`` within each load's folder
``dim_account/``, ``dim_source/``, ``dim_date/``
                       the dimensions, written anew by each load
``rejects/``           CSV with a header, by run and source
``quarantine/``        invalid documents with their error
``run_events/``, ``run_results/``
                       the run log: runs that started or failed, and completed ones
``staging/``           each load's staged lines, written once and read by every step
``commits/``           which folders of these tables count (:mod:`finledger.plans.commits`)

Each load stages its input once (parse, normalise, classify), so the source is
scanned once and the later steps survive lost executors by reading the staged
files instead of recomputing. The last step commits facts, dimensions, rejects and
the completed runs together: a load that fails at any point has no facts, and
loading again finds none. A batch that is committed is not loaded again, so a
restarted stream neither duplicates nor loses anything.
"""

from __future__ import annotations

import datetime as dt
import math
import time
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finledger.operators import warehouse as wh
from finledger.operators.keys import dense_positions
from finledger.operators.normalize import REJECT_COLUMNS, rejects_of, stage_lines
from finledger.plans import commits
from finledger.plans.commits import State, Warehouse, exists, fs_path, read_added, read_replaced
from finledger.plans.ledger import staged_accounts
from finledger.sources import column_reports as cr
from finledger.sources import period_statements as ps
from finledger.sources.documents import parsed
from finledger.functions.ids import account_id_of

RAW_LINE_COLUMNS = (
    "line_id",
    "account_name",
    "account_type",
    "parent_account",
    "period_start",
    "period_end",
    "amount",
    "currency",
    "source_system",
    "source_account_id",
    "source_record_id",
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("records_failed", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
    ]
)

ACCOUNT_DIM_SCHEMA = (
    "account_key bigint, account_id string, account_name string, account_type string, "
    "account_category string, parent_account_name string, is_parent boolean, source_system string, "
    "source_account_id string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
SOURCE_DIM_SCHEMA = "source_key int, source_name string, source_description string"
CALENDAR_SCHEMA = (
    "date_key int, date date, year int, quarter int, month int, month_name string, year_quarter string, year_month string"
)
FACT_SCHEMA = (
    "fact_key bigint, account_key bigint, period_start_key int, period_end_key int, source_key int, "
    "amount decimal(20,2), currency string, quarter int, month int, year_quarter string, source_record_id string, year int"
)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The newest complete generation of the warehouse at ``root`` (a new warehouse is generation 0)."""
    published = _subfolders(spark, _published(root), "generation=")
    return Warehouse(root, max(map(int, published), default=0))


def _published(root: str) -> str:
    return f"{root.rstrip('/')}/published"


def _now() -> Column:
    """The present time in UTC, whatever the session's time zone."""
    return F.lit(str(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))).cast("timestamp_ntz")


def _subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    p, fs = fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return [n.removeprefix(prefix) for n in names if n.startswith(prefix)]


# --- stored tables -----------------------------------------------------------


def read_facts(spark: SparkSession, wh_: Warehouse, state: State | None = None) -> DataFrame:
    """The facts of every committed load."""
    return read_added(spark, wh_, state or commits.current(spark, wh_), "fact_financials", FACT_SCHEMA)


def read_accounts(spark: SparkSession, wh_: Warehouse, state: State | None = None) -> DataFrame:
    return read_replaced(spark, wh_, state or commits.current(spark, wh_), "dim_account", ACCOUNT_DIM_SCHEMA)


def read_sources(spark: SparkSession, wh_: Warehouse, state: State | None = None) -> DataFrame:
    return read_replaced(spark, wh_, state or commits.current(spark, wh_), "dim_source", SOURCE_DIM_SCHEMA)


def read_calendar(spark: SparkSession, wh_: Warehouse, state: State | None = None) -> DataFrame:
    return read_replaced(spark, wh_, state or commits.current(spark, wh_), "dim_date", CALENDAR_SCHEMA)


def seed_dimensions(spark: SparkSession, wh_: Warehouse, account_dim: DataFrame, source_dim: DataFrame) -> None:
    """Start an empty warehouse's dimensions from existing tables (an earlier load's)."""
    written = {}
    for table, rows, schema in (("dim_account", account_dim, ACCOUNT_DIM_SCHEMA), ("dim_source", source_dim, SOURCE_DIM_SCHEMA)):
        written[table] = wh_.new_folder(table)
        rows.select(*spark.createDataFrame([], schema).columns).write.parquet(wh_.path(written[table]))
    if not commits.commit(spark, wh_, State(), "seed", replaced=written):
        raise RuntimeError("the warehouse is not empty")


# --- run log -----------------------------------------------------------------


def read_run_log(spark: SparkSession, wh_: Warehouse) -> DataFrame:
    """Every event of the run log, or an empty log."""
    completed = read_added(spark, wh_, commits.current(spark, wh_), "run_results", RUN_LOG_SCHEMA)
    if not exists(spark, wh_.path("run_events")):
        return completed
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(wh_.path("run_events")).unionByName(completed)


def current_runs(spark: SparkSession, wh_: Warehouse) -> DataFrame:
    """The latest event of each run."""
    log = read_run_log(spark, wh_)
    latest = log.groupBy("run_id").agg(F.max("id").alias("id"))
    return log.join(latest, ["run_id", "id"])


def _events(runs: DataFrame, status: str, error: str | None = None) -> DataFrame:
    """Run-log events for ``runs``; counts are 0 unless the runs have them.

    Event ids start at the present time in nanoseconds, so that they increase from
    call to call without reading the log.
    """
    counts = [F.coalesce(F.col(c), F.lit(0)) if c in runs.columns else F.lit(0) for c in ("records_processed", "records_failed")]
    return runs.coalesce(1).select(  # one row per run
        (F.lit(time.time_ns()) + F.monotonically_increasing_id()).alias("id"),
        "run_id",
        "source_system",
        "source_file",
        F.lit(status).alias("status"),
        counts[0].cast("long").alias("records_processed"),
        counts[1].cast("long").alias("records_failed"),
        F.lit(error).cast("string").alias("error_message"),
        "started_at",
        (F.lit(None).cast("timestamp_ntz") if status == "started" else _now()).alias("completed_at"),
    )


def _start_runs(wh_: Warehouse, keys: DataFrame, attempt: str) -> DataFrame:
    """Log a started run for each of ``keys`` (``run_key, source_system, source_file``) and return the runs."""
    digest = F.md5(F.concat_ws("/", F.lit(attempt), "run_key"))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    runs = keys.withColumn("run_id", F.concat_ws("-", *parts)).withColumn("started_at", _now())
    path = _staging(wh_, attempt, "runs")
    runs.write.parquet(path)
    runs = keys.sparkSession.read.schema(runs.schema).parquet(path)
    _events(runs, "started").write.mode("append").parquet(wh_.path("run_events"))
    return runs


def _fail_runs(wh_: Warehouse, runs: DataFrame, error: Exception) -> list[dict]:
    failed = _events(runs, "failed", str(error))
    failed.write.mode("append").parquet(wh_.path("run_events"))
    return _results(failed)


def _results(events: DataFrame) -> list[dict]:
    """Events as dicts, one per source; runs of single files are added up to one."""
    first = [F.first(c).alias(c) for c in ("error_message", "started_at", "completed_at")]
    sums = [F.sum(c).alias(c) for c in ("records_processed", "records_failed")]
    run_id = F.when(F.col("source_file").isNull(), F.col("run_id"))
    grouped = events.groupBy(run_id.alias("run_id"), "source_system", "status").agg(*sums, *first)
    return [r.asDict() for r in grouped.orderBy("source_system").collect()]


# --- the load ----------------------------------------------------------------


def _staging(wh_: Warehouse, attempt: str, *parts: str) -> str:
    return wh_.path("staging", f"attempt={attempt}", *parts)


def _stage(spark: SparkSession, wh_: Warehouse, lines: DataFrame, run_key: str, attempt: str) -> DataFrame:
    """Normalise and classify every line once, write the result, and read it back."""
    staged = stage_lines(lines.withColumn("run_key", F.col(run_key)), keep=("run_key",)).select(
        "*",
        F.coalesce(account_id_of(F.col("source_system"), F.col("account_type"), F.col("account_name")), F.lit("")).alias("account_id"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    path = _staging(wh_, attempt, "lines")
    staged.write.parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def _write_outcome(spark: SparkSession, wh_: Warehouse, staged: DataFrame, runs: DataFrame) -> dict[str, str]:
    """Write rejects and completed runs; returns their folders by table."""
    folders = {t: wh_.new_folder(t) for t in ("rejects", "run_results")}
    rejects = rejects_of(staged, keep=("run_key",)).join(runs.select("run_key", "run_id"), "run_key")
    write_rejects(rejects, wh_.path(folders["rejects"]))
    counts = staged.groupBy("run_key").agg(
        F.count_if(F.col("status").isNull()).alias("records_processed"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != "zero")).alias("records_failed"),
    )
    _events(runs.join(counts, "run_key", "left"), "completed").write.parquet(wh_.path(folders["run_results"]))
    return folders


def _write_star(spark: SparkSession, wh_: Warehouse, staged: DataFrame, rules: DataFrame, state: State) -> tuple[dict[str, str], str, int]:
    """Write dimensions and facts that follow on ``state``: (dimension folders, fact folder, next fact key)."""
    accepted = staged.where(F.col("status").isNull())
    folders = {t: wh_.new_folder(t) for t in ("dim_account", "dim_source", "dim_date", "fact_financials")}
    facts_folder = folders.pop("fact_financials")

    accounts = wh.upsert_accounts(read_accounts(spark, wh_, state), staged_accounts(staged, rules))
    accounts.write.parquet(wh_.path(folders["dim_account"]))
    sources = wh.upsert_sources(read_sources(spark, wh_, state), accepted.select("source_system"))
    sources.write.parquet(wh_.path(folders["dim_source"]))
    calendar = wh.extended_calendar(accepted, read_calendar(spark, wh_, state) if "dim_date" in state.replaced else None)
    calendar.write.parquet(wh_.path(folders["dim_date"]))

    written = State(replaced=folders)
    position, rows = dense_positions(staged, "row_id")
    # The dimensions were just written, so the planner sees their file sizes and
    # broadcasts them only when they are under the broadcast threshold.
    facts = wh.build_facts(
        accepted,
        read_accounts(spark, wh_, written),
        read_sources(spark, wh_, written),
        fact_key=position + F.lit(state.next_fact_key),
        count_dimensions=False,
    )
    facts.write.partitionBy("year").parquet(wh_.path(facts_folder))
    return folders, facts_folder, state.next_fact_key + rows


# Raw values keep their padding, quotes and line breaks.
REJECT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejects as CSV with a header under ``run_id=<id>/source=<name>/``.

    ``rejects`` has the reject columns and a ``run_id``. Each file holds the ten
    reject columns (the line id stays out); a source without rejects gets no
    folder.
    """
    columns = [c for c in REJECT_COLUMNS if c != "line_id"]
    (
        rejects.select(*columns, "run_id", F.col("source_system").alias("source"))
        .write.mode("append")
        .partitionBy("run_id", "source")
        .options(**REJECT_CSV)
        .csv(path)
    )


REJECTS_SCHEMA = (
    "source_system string, account_name string, account_type string, parent_account string, "
    "period_start string, period_end string, amount double, currency string, error_message string, "
    "error_type string, run_id string, source string"
)


def read_reject_files(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Rejects written by :func:`write_rejects` to ``root`` or folders in it, with their ``run_id`` and ``source``."""
    files = spark.read.schema(REJECTS_SCHEMA).options(**REJECT_CSV, multiLine=True, basePath=root)
    return files.csv(folders or root).drop("part")


def read_rejects(spark: SparkSession, wh_: Warehouse) -> DataFrame:
    """The rejects of every committed load."""
    folders = commits.current(spark, wh_).added.get("rejects", [])
    if not folders:
        return spark.createDataFrame([], REJECTS_SCHEMA)
    return read_reject_files(spark, wh_.path("rejects"), [wh_.path(f) for f in folders])


def seed_run_log(spark: SparkSession, wh_: Warehouse, runs: DataFrame) -> None:
    """Start a warehouse's run log from an earlier log with the same columns."""
    if not exists(spark, wh_.path("run_events")):
        runs.select(*RUN_LOG_SCHEMA.fieldNames()).write.parquet(wh_.path("run_events"))


def audit_counts(lines: DataFrame) -> DataFrame:
    """Per source system (NULL as unknown): lines accepted and lines rejected; zero amounts in neither."""
    staged = stage_lines(lines)
    return staged.groupBy("source_system").agg(
        F.count_if(F.col("status").isNull()).alias("processed"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != "zero")).alias("failed"),
    )


def run_audit(spark: SparkSession, wh_: Warehouse, lines: DataFrame) -> DataFrame:
    """Audit one load of a flat feed: count per source, append completed runs to the run log."""
    counts = audit_counts(lines).withColumnsRenamed({"processed": "records_processed", "failed": "records_failed"})
    counts = counts.withColumn("run_key", F.col("source_system")).withColumn("source_file", F.lit(None).cast("string"))
    audited = _events(_start_runs(wh_, counts, uuid.uuid4().hex), "completed")
    audited.write.mode("append").parquet(wh_.path("run_events"))
    return audited.select(
        "source_system", "status", F.col("records_processed").alias("processed"), F.col("records_failed").alias("failed"), "error_message"
    )


def is_loaded(spark: SparkSession, wh_: Warehouse, batch: str) -> bool:
    """Whether a batch is part of the warehouse."""
    return batch in commits.current(spark, wh_).batches


def _recorded(spark: SparkSession, wh_: Warehouse, state: State, batch: str) -> list[dict]:
    """The results of a batch that is part of the warehouse."""
    return _results(spark.read.schema(RUN_LOG_SCHEMA).parquet(wh_.path(state.batches[batch]["run_results"])))


def load_lines(
    spark: SparkSession,
    wh_: Warehouse,
    lines: DataFrame,
    rules: DataFrame,
    run_key: str = "source_system",
    runs: DataFrame | None = None,
    batch: str | None = None,
    attempt: str | None = None,
    also: dict[str, str] | None = None,
) -> list[dict]:
    """Load raw lines as one run per distinct value of ``run_key``.

    ``lines`` has the raw-line columns. All runs share one staging pass and one
    commit; each gets its own run id, run-log events, counts and reject files.
    ``runs`` are runs that have been started already, also for keys without lines.
    ``batch`` names the load (a new id by default); a batch that is part of the
    warehouse is not loaded again. ``also`` are further folders to commit. Returns
    a result per source.
    """
    batch = batch or uuid.uuid4().hex
    attempt = attempt or uuid.uuid4().hex
    state = commits.current(spark, wh_)
    if batch in state.batches:
        return _recorded(spark, wh_, state, batch)
    keyed = lines.withColumn("source_system", F.coalesce(F.col("source_system"), F.lit("unknown")))
    if runs is None:
        keys = keyed.select(F.col("source_system").alias("run_key"), "source_system", F.lit(None).cast("string").alias("source_file")).distinct()
        runs = _start_runs(wh_, keys, attempt)
    try:
        staged = _stage(spark, wh_, keyed, run_key, attempt)
        outcome = _write_outcome(spark, wh_, staged, runs)
        while True:
            dimensions, facts, next_key = _write_star(spark, wh_, staged, rules, state)
            if commits.commit(spark, wh_, state, batch, {"fact_financials": facts, **outcome, **(also or {})}, dimensions, next_key):
                break
            state = commits.current(spark, wh_)
            if batch in state.batches:
                return _recorded(spark, wh_, state, batch)
    except Exception as error:
        return _fail_runs(wh_, runs, error)
    return _results(spark.read.schema(RUN_LOG_SCHEMA).parquet(wh_.path(outcome["run_results"])))


#: Documents that one task parses and walks at most, on average.
TASK_DOCUMENTS = 2_000


def _spread(docs: DataFrame) -> DataFrame:
    """``docs`` dealt evenly to at least as many tasks as there are cores.

    Parsing and walking takes far longer than reading, and a table may be one file that
    cannot be split.
    """
    return docs.repartition(max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(docs.count() / TASK_DOCUMENTS)))


def stage_documents(wh_: Warehouse, docs: DataFrame, error_of, attempt: str) -> tuple[DataFrame, str]:
    """Parse and check documents once: (the valid ones, the folder with the invalid ones and their error).

    The parsed documents are staged as Parquet with their variant, so the later walks
    read the variant instead of parsing the text again.
    """
    spark = docs.sparkSession
    path = _staging(wh_, attempt, "documents")
    columns = ("doc_id", "source_file", "received_at", "body")
    checked = parsed(_spread(docs)).withColumn("error", error_of(F.col("doc"))).select(*columns, "doc", "error")
    checked.write.parquet(path)
    staged = spark.read.schema(checked.schema).parquet(path)
    quarantine = wh_.new_folder("quarantine")
    staged.where(F.col("error").isNotNull()).select(*columns, "error").write.parquet(wh_.path(quarantine))
    return staged.where(F.col("error").isNull()).drop("error"), quarantine


QUARANTINE_SCHEMA = "doc_id bigint, source_file string, received_at timestamp_ntz, body string, error string"


def read_quarantine(spark: SparkSession, wh_: Warehouse) -> DataFrame:
    """The invalid documents of every committed load, with their error."""
    return read_added(spark, wh_, commits.current(spark, wh_), "quarantine", QUARANTINE_SCHEMA)


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Give document lines an orderable id: document, then ``line``, the number within it.

    The id orders lines as a reader meets them (documents by id), which decides the
    first line of an account. Repeats of a document get the same ids.
    """
    document = F.col("doc_id").cast("decimal(19,0)") * F.lit(Decimal(10**19))
    return lines.withColumn("line_id", (document + F.col("line")).cast("decimal(38,0)"))


def column_report_lines(docs: DataFrame) -> DataFrame:
    """Raw lines of valid column-report documents, with orderable line ids and their file."""
    return _with_line_ids(cr.report_lines(docs)).select(
        *[
            F.lit(None).cast("string").alias(c) if c in ("source_account_id", "source_record_id") else F.col(c)
            for c in RAW_LINE_COLUMNS
        ],
        "source_file",
    )


def _load_documents(
    wh_: Warehouse, docs: DataFrame, rules: DataFrame, run_key: str, batch: str | None, source: str, error_of, lines_of
) -> list[dict]:
    """Load one kind of document; its runs are logged as started before anything else can fail."""
    spark = docs.sparkSession
    batch, attempt = batch or uuid.uuid4().hex, uuid.uuid4().hex
    if is_loaded(spark, wh_, batch):
        return _recorded(spark, wh_, commits.current(spark, wh_), batch)
    if run_key == "source_file" and "source_file" in docs.columns:
        keys = docs.select(F.col("source_file").alias("run_key"), F.lit(source).alias("source_system"), "source_file").distinct()
    else:
        keys = spark.createDataFrame([(source, source, None)], "run_key string, source_system string, source_file string")
    runs = _start_runs(wh_, keys, attempt)
    try:
        valid, quarantine = stage_documents(wh_, docs, error_of, attempt)
        lines = lines_of(valid)
        if run_key == "source_file":
            files = valid.select("source_file").distinct()
            invalid = runs.join(files, "source_file", "left_anti")
            _events(invalid, "failed", "no valid document").write.mode("append").parquet(wh_.path("run_events"))
            runs = runs.join(files, "source_file", "left_semi")
    except Exception as error:
        return _fail_runs(wh_, runs, error)
    return load_lines(spark, wh_, lines, rules, run_key, runs, batch, attempt, {"quarantine": quarantine})


def load_column_reports(
    spark: SparkSession,
    wh_: Warehouse,
    docs: DataFrame,
    rules: DataFrame,
    run_key: str = "source_system",
    batch: str | None = None,
) -> list[dict]:
    """Load column-report documents: quarantine the invalid, load the lines of the rest.

    With ``run_key='source_file'`` every valid file is its own run.
    """
    return _load_documents(wh_, docs, rules, run_key, batch, "quickbooks", cr.validation_error, column_report_lines)


def period_statement_lines(docs: DataFrame) -> DataFrame:
    """Raw lines of valid period-statement documents, with orderable line ids and their file."""
    return _with_line_ids(ps.statement_lines(docs)).select(*RAW_LINE_COLUMNS, "source_file")


def load_period_statements(
    spark: SparkSession,
    wh_: Warehouse,
    docs: DataFrame,
    rules: DataFrame,
    run_key: str = "source_system",
    batch: str | None = None,
) -> list[dict]:
    """Load period-statement documents: quarantine the invalid, load the leaf lines of the rest.

    With ``run_key='source_file'`` every valid file is its own run.
    """
    return _load_documents(wh_, docs, rules, run_key, batch, "rootfi", ps.validation_error, period_statement_lines)


def load_flat_lines(spark: SparkSession, wh_: Warehouse, lines: DataFrame, rules: DataFrame) -> list[dict]:
    """Load a flat line feed, one run per source system."""
    return load_lines(spark, wh_, lines.select(*RAW_LINE_COLUMNS), rules)


def load_all(
    spark: SparkSession,
    wh_: Warehouse,
    rules: DataFrame,
    reports: DataFrame | None = None,
    statements: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> list[dict]:
    """Load every given source into one warehouse; a failing source does not stop the others.

    Returns the runs of every source and a ``total`` row summing their counts,
    completed only when every run completed.
    """
    results: list[dict] = []
    jobs = [
        ("quickbooks", reports, load_column_reports),
        ("rootfi", statements, load_period_statements),
        ("flat_feed", lines, load_flat_lines),
    ]
    for name, data, job in jobs:
        if data is None:
            continue
        try:
            results.extend(job(spark, wh_, data, rules))
        except Exception as error:  # even its runs could not be told apart
            keys = spark.createDataFrame([(name, name, None)], "run_key string, source_system string, source_file string")
            results.extend(_fail_runs(wh_, _start_runs(wh_, keys, uuid.uuid4().hex), error))
    total = dict(
        run_id=None,
        source_system="total",
        status="completed" if all(r["status"] == "completed" for r in results) else "failed",
        records_processed=sum(int(r.get("records_processed") or 0) for r in results),
        records_failed=sum(int(r.get("records_failed") or 0) for r in results),
    )
    return results + [total]


def append_facts(facts: DataFrame, path: str) -> None:
    """Append facts to a fact table partitioned by year; appending the same facts twice duplicates them."""
    facts.write.mode("append").partitionBy("year").parquet(path)


def full_refresh(
    spark: SparkSession,
    root: str,
    rules: DataFrame,
    reports: DataFrame | None = None,
    statements: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> list[dict]:
    """Replace every table of the warehouse at ``root`` with a fresh load of the given sources.

    The load goes to a new generation of the warehouse, whose dimensions, calendar,
    facts and run log start empty. Readers take it once every source has loaded;
    if one fails, the warehouse stays as it was.
    """
    begun = [int(g) for g in _subfolders(spark, root, "generation=")]
    fresh = Warehouse(root, 1 + max([open_warehouse(spark, root).generation, *begun]))
    results = load_all(spark, fresh, rules, reports=reports, statements=statements, lines=lines)
    if results[-1]["status"] == "completed":
        marker, fs = fs_path(spark, f"{_published(root)}/generation={fresh.generation}")
        fs.mkdirs(marker)
    return results


def results_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    """Run results as a DataFrame of ``run_id, source_system, status, records_processed, records_failed``."""
    rows = [
        (r["run_id"], r["source_system"], r["status"], int(r.get("records_processed") or 0), int(r.get("records_failed") or 0))
        for r in results
    ]
    return spark.createDataFrame(
        rows, "run_id string, source_system string, status string, records_processed bigint, records_failed bigint"
    )


def check_completed(results: list[dict]) -> None:
    """Raise if any run has not completed."""
    failed = [r for r in results if r["status"] != "completed"]
    if failed:
        raise RuntimeError(f"{len(failed)} runs failed, the first with: {failed[0].get('error_message')}")


def done_files(load_runs: DataFrame) -> DataFrame:
    """Files with a completed run."""
    return load_runs.where(F.col("status") == "completed").select("source_file").distinct()


def resume(
    spark: SparkSession,
    wh_: Warehouse,
    rules: DataFrame,
    load_runs: DataFrame,
    reports: DataFrame,
    statements: DataFrame,
) -> DataFrame:
    """Load only document files without a completed run; one outcome row per document row.

    Each loaded file gets its own run and run-log rows. Raises if a load fails,
    after its runs are logged; files that did load are skipped the next time.
    """
    done = done_files(load_runs)
    todo_reports = reports.join(done, "source_file", "left_anti")
    todo_statements = statements.join(done, "source_file", "left_anti")
    results = load_column_reports(spark, wh_, todo_reports, rules, run_key="source_file")
    results += load_period_statements(spark, wh_, todo_statements, rules, run_key="source_file")
    check_completed(results)

    def outcome(err):
        return F.when(err.isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))

    r = parsed(todo_reports).select("doc_id", "source_file", outcome(cr.validation_error(F.col("doc"))).alias("outcome"))
    s = parsed(todo_statements).select("doc_id", "source_file", outcome(ps.validation_error(F.col("doc"))).alias("outcome"))
    return r.unionByName(s)
