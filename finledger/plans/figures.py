"""Document figures held once, as last reported.

Companies export the same months again and again, and later documents correct earlier
ones. The fact table adds up whatever is loaded. This table instead holds one figure
per account, period and source record: that of the latest document which has it.

The table is stored by year. A merge reads and writes only the years that the new
documents touch, and replaces them in one commit. As a figure's latest document does
not depend on the order of loads, documents can arrive in any order, in parts or
repeatedly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.functions.ids import account_id_of
from finledger.functions.money import TOTAL
from finledger.operators.normalize import stage_lines
from finledger.plans import commits, jobs
from finledger.sources import column_reports, period_statements

FIGURE = ("account_id", "period_start", "period_end", "source_record_id")
FIGURES_SCHEMA = (
    "account_id string, period_start date, period_end date, source_record_id string, currency string, "
    "source_system string, doc_id bigint, received_at timestamp_ntz, account_type string, account_name string, amount decimal(38,2)"
)


def _latest(parts: DataFrame) -> DataFrame:
    """Of the rows of :data:`FIGURES_SCHEMA` those whose document is the figure's latest, each once."""
    document = ("received_at", "doc_id", "source_system")
    of_document = F.collect_set(F.struct("currency", "account_type", "account_name", "amount")).alias("parts")
    documents = parts.groupBy(*FIGURE, *document).agg(of_document)  # a row per currency and document
    latest = documents.groupBy(*FIGURE).agg(F.max(F.struct(*document, "parts")).alias("latest"))
    return latest.select(*FIGURE, "latest.*").select(*FIGURE, *document, F.inline("parts"))


def document_figures(lines: DataFrame) -> DataFrame:
    """What each document says of each figure: its accepted lines added up per currency.

    ``lines`` are raw lines with ``doc_id``, ``received_at`` and ``doc_row``. Rows that
    repeat a document count once.
    """
    lines = lines.withColumn("line_id", F.lit(None).cast("long"))
    for column in ("source_account_id", "source_record_id"):
        if column not in lines.columns:
            lines = lines.withColumn(column, F.lit(None).cast("string"))
    accepted = stage_lines(lines, keep=("doc_id", "received_at", "doc_row")).where(F.col("status").isNull())
    accepted = accepted.withColumn("account_id", account_id_of(F.col("source_system"), F.col("account_type"), F.col("account_name")))
    keys = (*FIGURE, "currency", "source_system", "doc_id", "received_at")
    of_copy = accepted.groupBy(*keys, "doc_row").agg(
        F.min("account_type").alias("account_type"), F.min("account_name").alias("account_name"), F.sum("amount").cast(TOTAL).alias("amount")
    )
    once = of_copy.groupBy(*keys).agg(F.min(F.struct("account_type", "account_name", "amount")).alias("copy"))
    return once.select(*keys, "copy.*")


def merge_documents(spark: SparkSession, wh_: commits.Warehouse, reports: DataFrame | None = None, statements: DataFrame | None = None) -> None:
    """Merge documents of either format into the warehouse's figures; invalid ones go to quarantine."""
    formats = (
        (reports, column_reports.validation_error, column_reports.report_lines),
        (statements, period_statements.validation_error, period_statements.statement_lines),
    )
    for docs, error_of, lines_of in formats:
        if docs is None:
            continue
        attempt = uuid.uuid4().hex
        valid, quarantine = jobs.stage_documents(wh_, docs, error_of, attempt)
        path = wh_.path("staging", f"attempt={attempt}", "figures")
        document_figures(lines_of(valid)).write.parquet(path)
        new = spark.read.schema(FIGURES_SCHEMA).parquet(path)
        years = [r["year"] for r in new.select(F.year("period_start").alias("year")).distinct().collect()]
        while True:
            state = commits.current(spark, wh_)
            folder = wh_.new_folder("figures")
            merged = _latest(new.unionByName(read_figures(spark, wh_, state, years)))
            merged.withColumn("year", F.year("period_start")).write.partitionBy("year").parquet(wh_.path(folder))
            replaced = {f"figures/{year}": f"{folder}/year={year}" for year in years}
            if commits.commit(spark, wh_, state, f"documents-{attempt}", {"quarantine": quarantine}, replaced):
                break


def read_figures(spark: SparkSession, wh_: commits.Warehouse, state: commits.State | None = None, years: list[int] | None = None) -> DataFrame:
    """The figures of all years, or of some."""
    state = state or commits.current(spark, wh_)
    stored = {int(table.removeprefix("figures/")): folder for table, folder in state.replaced.items() if table.startswith("figures/")}
    folders = [wh_.path(folder) for year, folder in stored.items() if years is None or year in years]
    if not folders:
        return spark.createDataFrame([], FIGURES_SCHEMA)
    return spark.read.schema(FIGURES_SCHEMA).parquet(*folders)


def reconcile_sources(figures: DataFrame, first: str = "quickbooks", second: str = "rootfi") -> DataFrame:
    """Totals of two sources side by side, per period, account type, account name and currency.

    Names match whatever their case. A source without such figures has NULL, and so
    does the difference then.
    """
    keys = ("period_start", "period_end", "account_type", "account_name", "currency")
    totals = {name: F.sum(F.when(F.col("source_system") == source, F.col("amount"))).cast(TOTAL).alias(name)
              for name, source in (("report_total", first), ("statement_total", second))}
    both = figures.withColumn("account_name", F.lower("account_name")).groupBy(*keys).agg(*totals.values())
    return both.withColumn("difference", (F.col("report_total") - F.col("statement_total")).cast(TOTAL))
