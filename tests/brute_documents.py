"""Plain-Python flattening of the two document formats, to check the Spark readers against."""

from __future__ import annotations

import json

WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"


def strip(text: str | None) -> str:
    return (text or "").strip(WHITE_SPACE)


def loads(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def get(value, key: str):
    return value.get(key) if isinstance(value, dict) else None


def text(value) -> str | None:
    """A JSON string or number as text."""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def string(value) -> str | None:
    return value if isinstance(value, str) else None


def as_list(value) -> list:
    if value is None:
        return []
    return value if isinstance(value, list) else [value]


# --- column reports ----------------------------------------------------------


def qb_error(doc) -> str | None:
    if doc is None:
        return "invalid_json"
    data = get(doc, "data")
    if not isinstance(data, dict):
        return "missing_data"
    for key in ("Header", "Columns", "Rows"):
        if key not in data:
            return f"missing_{key.lower()}"
    return None


def qb_periods(doc) -> list[tuple]:
    """(title, start, end, key) of each money column; of repeated entries the last counts."""
    periods = []
    for column in as_list(get(doc["data"]["Columns"], "Column")):
        if get(column, "ColType") == "Money":
            meta = {m["Name"]: m.get("Value") for m in as_list(column.get("MetaData")) if isinstance(get(m, "Name"), str)}
            periods.append((column.get("ColTitle"), meta.get("StartDate"), meta.get("EndDate"), meta.get("ColKey")))
    return periods


def account_type(row, inherited: str | None) -> str | None:
    if get(row, "type") != "Section":
        return inherited
    group = string(row.get("group")) or ""
    if "Income" in group or "Revenue" in group:
        return "revenue"
    if "Cost of Goods Sold" in group or "COGS" in group:
        return "cogs"
    return "expense" if "Expenses" in group else inherited


def data_name(row) -> str:
    """The trimmed name of a Data row; empty for other rows."""
    cells = get(row, "ColData")
    if get(row, "type") != "Data" or not isinstance(cells, list) or not cells:
        return ""
    return strip(text(get(cells[0], "value")))


def qb_rows(doc) -> list[tuple]:
    """(path, row, type, parent) of every named Data row."""
    found = []

    def visit(rows, path: list[int], inherited: str | None, parent: str | None) -> None:
        for i, row in enumerate(as_list(rows)):
            kind, name = account_type(row, inherited), data_name(row)
            if name:
                found.append((path + [i], row, kind, parent))
            visit(get(get(row, "Rows"), "Row"), path + [i], kind, name or parent)

    visit(get(doc["data"]["Rows"], "Row"), [], None, None)
    return found


def money(cell) -> float:
    """Digits with at most one point and an optional sign, once commas and dollars are gone; anything else is 0."""
    value = get(cell, "value")
    if not isinstance(value, str):
        return 0.0
    plain = strip(value.replace(",", "").replace("$", ""))
    digits = plain.removeprefix("-") if plain.startswith("-") else plain.removeprefix("+")
    if not digits.replace(".", "", 1).replace("e", "0", 1).isascii() or "_" in digits or not digits[:1].strip("+-"):
        return 0.0
    try:
        return float(plain) if digits[0] in "0123456789." else 0.0
    except ValueError:
        return 0.0


def qb_lines(doc) -> list[tuple]:
    currency = string(get(doc["data"]["Header"], "Currency"))
    lines = []
    for path, row, kind, parent in qb_rows(doc):
        for i, (_, start, end, _) in enumerate(qb_periods(doc)):
            amount = money(row["ColData"][i + 1]) if i + 1 < len(row["ColData"]) else 0.0
            if amount:
                lines.append((path, i, data_name(row), kind or "other", parent, start, end, amount, "USD" if currency is None else currency, "quickbooks"))
    return lines


# --- period statements -------------------------------------------------------

SECTIONS = {"revenue": "revenue", "cost_of_goods_sold": "cogs", "operating_expenses": "expense"}


def rf_error(doc) -> str | None:
    if doc is None:
        return "invalid_json"
    if not isinstance(doc, dict) or "data" not in doc:
        return "missing_data"
    if not isinstance(doc["data"], list):
        return "not_array"
    if not doc["data"]:
        return "empty_data"
    first = doc["data"][0]
    return None if isinstance(first, dict) and {"period_start", "period_end"} <= first.keys() else "missing_period"


def leaf_items(items, parent: str | None) -> list[tuple]:
    """(item, parent) of the items without children; a blank name leaves out an item and all below it."""
    found = []
    for item in items if isinstance(items, list) else []:
        name = string(get(item, "name"))
        if not strip(name):
            continue
        children = item.get("line_items")
        if isinstance(children, list) and children:
            found += leaf_items(children, name)
        else:
            found.append((item, parent))
    return found


def rf_lines(doc) -> list[tuple]:
    lines = []
    for period in doc["data"]:
        start, end = string(get(period, "period_start")), string(get(period, "period_end"))
        if not start or not end:
            continue
        record = text(period["rootfi_id"]) if "rootfi_id" in period else ""
        for key, kind in SECTIONS.items():
            for section in period[key] if isinstance(period.get(key), list) else []:
                for item, parent in leaf_items(get(section, "line_items"), string(get(section, "name"))):
                    value = item.get("value")
                    amount = float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else 0.0
                    if amount:
                        currency = string(period.get("currency_id")) or "USD"
                        lines.append((item["name"], kind, parent, start, end, amount, currency, "rootfi", text(item.get("account_id")), record))
    return lines
