"""Column-report P&L documents.

A column report is ``{"data": {"Header": ..., "Columns": {"Column": [...]},
"Rows": {"Row": ...}}}``: one ``Money`` column per period with ``MetaData``
Name/Value pairs, and a tree of ``Section`` and ``Data`` rows whose ``ColData``
cells hold the account name and then one amount per money column. ``Row`` may
be one object or an array at every level.

The readers here validate documents, list their money columns, walk the row
tree to any depth and unpivot the cells into raw ledger lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.functions.text import strip_unicode
from finledger.sources.documents import as_list, in_reading_order, names, node, parsed, structs, text, walk

# A plain decimal number, as the amount cells hold it once ',' and '$' are removed.
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_column_reports(docs: DataFrame) -> DataFrame:
    """One row per document: whether it parses, its report name and currency, and its money-column count."""
    d = parsed(docs)
    columns = as_list(node(F.col("doc"), "$.data.Columns.Column"))
    money = F.filter(columns, lambda c: F.try_variant_get(c, "$.ColType", "string") == "Money")
    return d.select(
        "doc_id",
        "source_file",
        F.col("doc").isNotNull().alias("parsed"),
        text(F.col("doc"), "$.data.Header.ReportName").alias("report_name"),
        text(F.col("doc"), "$.data.Header.Currency").alias("header_currency"),
        F.when(columns.isNotNull(), F.size(money)).cast("int").alias("money_columns"),
    )


def validation_error(doc) -> F.Column:
    """The first validation error of a parsed column report, NULL when it is valid."""
    data = names(doc, "$.data")
    return (
        F.when(doc.isNull(), F.lit("invalid_json"))
        .when(data.isNull(), F.lit("missing_data"))
        .when(~F.map_contains_key(data, "Header"), F.lit("missing_header"))
        .when(~F.map_contains_key(data, "Columns"), F.lit("missing_columns"))
        .when(~F.map_contains_key(data, "Rows"), F.lit("missing_rows"))
    )


def validate_column_reports(docs: DataFrame) -> DataFrame:
    """Each document's first validation error, or NULL."""
    return parsed(docs).select("doc_id", "source_file", validation_error(F.col("doc")).alias("error"))


def _valid(docs: DataFrame) -> DataFrame:
    d = parsed(docs)
    return d.where(validation_error(F.col("doc")).isNull())


def _last_meta(meta, name: str) -> F.Column:
    return F.try_element_at(F.filter(meta, lambda m: m["Name"] == name), F.lit(-1))["Value"]


def _periods(doc) -> F.Column:
    """The money columns of a document, in order, as ``array<struct<title, start_date, end_date, col_key>>``."""
    columns = structs(doc, "$.data.Columns.Column", "ColType:string,ColTitle:string,MetaData:variant")
    money = F.transform(
        F.filter(columns, lambda c: c["ColType"] == "Money"),
        lambda c: F.struct(c["ColTitle"].alias("title"), structs(c["MetaData"], "$", "Name:string,Value:string").alias("meta")),
    )

    def period(c):
        return F.struct(
            c["title"].alias("title"),
            _last_meta(c["meta"], "StartDate").alias("start_date"),
            _last_meta(c["meta"], "EndDate").alias("end_date"),
            _last_meta(c["meta"], "ColKey").alias("col_key"),
        )

    return F.coalesce(F.transform(money, period), F.array().cast(
        "array<struct<title:string,start_date:string,end_date:string,col_key:string>>"
    ))


def report_periods(docs: DataFrame) -> DataFrame:
    """One row per money column of each valid document: ordinal, title, dates and column key."""
    d = _valid(docs).select("doc_id", F.posexplode(_periods(F.col("doc"))).alias("ordinal", "p"))
    return d.select(
        "doc_id",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("p.title").alias("title"),
        F.col("p.start_date").alias("start_date"),
        F.col("p.end_date").alias("end_date"),
        F.col("p.col_key").alias("col_key"),
    )


# What a section's group contains, in the order tried, and the account type it sets.
SECTION_TYPES = (
    (("Income", "Revenue"), "revenue"),
    (("Cost of Goods Sold", "COGS"), "cogs"),
    (("Expenses",), "expense"),
)


# What a row of the tree holds; the rows below it are read when the walk gets there.
_ROW = "type:string,group:string,ColData:array<struct<value:variant>>,Rows:variant"


def _account_type(row: Column, inherited: Column) -> Column:
    found = F.lit(None).cast("string")
    for words, account_type in reversed(SECTION_TYPES):
        hit = F.lit(False)
        for word in words:
            hit = hit | F.contains(F.coalesce(row["group"], F.lit("")), F.lit(word))
        found = F.when(hit, F.lit(account_type)).otherwise(found)
    return F.coalesce(F.when(row["type"] == "Section", found), inherited)


def _name(row: Column) -> Column:
    """The trimmed name of a Data row, NULL if the row is of another type or has no name."""
    name = strip_unicode(F.try_variant_get(F.get(row["ColData"], F.lit(0))["value"], "$", "string"))
    return F.when((row["type"] == "Data") & (F.length(name) > 0), name)


def _named_rows(doc: Column, body: Column) -> Column:
    """Every named Data row of a parsed report in reading order, with its path, cells, account type and nearest named parent."""

    def rows(parent: Column, path: str, above: Column, account_type: Column, parent_account: Column) -> Column:
        return F.transform(
            structs(parent, path, _ROW),
            lambda row, i: F.struct(
                F.concat(above, F.array(i)).alias("path"),
                row["ColData"].alias("cells"),
                row["Rows"].alias("below"),
                _account_type(row, account_type).alias("account_type"),
                _name(row).alias("account_name"),
                parent_account.alias("parent_account"),
            ),
        )

    none = F.lit(None).cast("string")
    roots = rows(doc, "$.data.Rows.Row", F.array().cast("array<int>"), none, none)
    found = walk(
        roots,
        lambda r: rows(r["below"], "$.Row", r["path"], r["account_type"], F.coalesce(r["account_name"], r["parent_account"])),
        body,
    )
    return in_reading_order(F.filter(found, lambda r: r["account_name"].isNotNull()))


def _data_rows(docs: DataFrame) -> DataFrame:
    """Every named Data row of every valid document, with its number ``at``, cells, path, type and parent."""
    d = _valid(docs)
    return d.select(
        "doc_id",
        F.monotonically_increasing_id().alias("doc_row"),
        "source_file",
        "received_at",
        F.coalesce(text(F.col("doc"), "$.data.Header.Currency"), F.lit("USD")).alias("currency"),
        _periods(F.col("doc")).alias("periods"),
        _named_rows(F.col("doc"), F.col("body")).alias("rows"),
    ).select("*", F.posexplode("rows").alias("at", "row")).select("*", "row.*").drop("rows", "row")


def flatten_report_rows(docs: DataFrame) -> DataFrame:
    """Every named Data row under ``data.Rows.Row``, any depth, with account type and named parent.

    Names lose the white space around them.
    """
    return _data_rows(docs).select(
        "doc_id",
        "path",
        F.size("path").cast("int").alias("depth"),
        "account_name",
        F.coalesce(F.col("account_type"), F.lit("other")).alias("account_type"),
        "parent_account",
    )


def unpivot_report_cells(docs: DataFrame) -> DataFrame:
    """Raw lines: one per named Data row and money column i whose row has a cell i+1."""
    return report_lines(docs).drop("source_file", "received_at", "doc_row", "line")


def report_lines(docs: DataFrame) -> DataFrame:
    """:func:`unpivot_report_cells` with each line's ``source_file``, ``received_at``, ``doc_row`` and ``line``.

    ``doc_row`` tells apart repeated rows of one document within a run. ``line`` numbers a
    document's lines as a reader meets them: row by row, and periods left to right.

    Cell text loses every ',' and '$' and must then be a plain number; anything
    else (``(50)``, empty text, a JSON number) counts as 0, and zero lines are
    dropped before they become rows.
    """

    def line(period: Column, i: Column) -> Column:
        value = F.get("cells", i + 1)["value"]  # NULL if the row has no such cell
        cleaned = strip_unicode(F.translate(F.try_variant_get(value, "$", "string"), ",$", ""))
        is_number = (F.schema_of_variant(value) == "STRING") & cleaned.rlike(_NUMBER)
        amount = F.coalesce(F.when(is_number, cleaned.try_cast("double")), F.lit(0.0))
        return F.struct(i.alias("ordinal"), period.alias("period"), amount.alias("amount"))

    lines = _data_rows(docs).select(
        "doc_id",
        "doc_row",
        "source_file",
        "received_at",
        "path",
        "account_name",
        "account_type",
        "parent_account",
        "currency",
        (F.col("at").cast("long") * F.size("periods")).alias("line"),
        F.inline(F.filter(F.transform("periods", line), lambda x: x["amount"] != 0)),
    )
    return lines.select(
        "doc_id",
        "path",
        F.col("ordinal").cast("int").alias("ordinal"),
        "account_name",
        F.coalesce(F.col("account_type"), F.lit("other")).alias("account_type"),
        "parent_account",
        F.col("period.start_date").alias("period_start"),
        F.col("period.end_date").alias("period_end"),
        "amount",
        "currency",
        F.lit("quickbooks").alias("source_system"),
        "source_file",
        "received_at",
        "doc_row",
        (F.col("line") + F.col("ordinal")).alias("line"),
    )
