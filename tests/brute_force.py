"""Plain-Python statements of the feed checks, used to test the Spark versions row by row."""

from __future__ import annotations

import csv
import io
import json
import re

ORDER_KEYS = ["order_id", "pos_id", "timestamp", "items"]
ITEM_KEYS = ["sku", "quantity", "price"]
STOCK_COLUMNS = ["warehouse_id", "date", "sku", "quantity_on_hand"]


def order_findings(path: str, content: str) -> list[tuple]:
    """(path, record_index, item_index, level, code, field) for one order file."""
    if not path.endswith(".json"):
        return []
    if content == "":
        return [(path, None, None, "ERROR", "EMPTY_FILE", None)]
    try:
        doc = json.loads(content, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return [(path, None, None, "ERROR", "INVALID_JSON", None)]
    if not isinstance(doc, list):
        return [(path, None, None, "ERROR", "NOT_ARRAY", None)]
    out = []
    for i, order in enumerate(doc):
        if not isinstance(order, dict):
            out.append((path, i, None, "ERROR", "NOT_OBJECT", None))
            continue
        for k in ORDER_KEYS:
            if k not in order:
                out.append((path, i, None, "ERROR", "MISSING_FIELD", k))
        if "items" not in order:
            continue
        items = order["items"]
        if not isinstance(items, list):
            out.append((path, i, None, "ERROR", "ITEMS_NOT_ARRAY", "items"))
            continue
        if not items:
            out.append((path, i, None, "WARNING", "EMPTY_ITEMS", "items"))
        for j, item in enumerate(items):
            if not isinstance(item, dict):
                out.append((path, i, j, "ERROR", "ITEM_NOT_OBJECT", None))
                continue
            for k in ITEM_KEYS:
                if k not in item:
                    out.append((path, i, j, "ERROR", "MISSING_FIELD", k))
            q = item.get("quantity")
            if "quantity" in item and not (isinstance(q, int) and not isinstance(q, bool) and q > 0):
                out.append((path, i, j, "ERROR", "INVALID_QUANTITY", "quantity"))
            p = item.get("price")
            if "price" in item and not (isinstance(p, (int, float)) and not isinstance(p, bool) and p >= 0):
                out.append((path, i, j, "ERROR", "INVALID_PRICE", "price"))
    return out


def _csv_rows(content: str) -> list[list[str]]:
    first, *later = re.split(r"\r?\n", content)
    lines = [first, *[line for line in later if line != ""]]
    return [next(csv.reader(io.StringIO(line)), [""]) for line in lines]


def stock_findings(path: str, content: str) -> list[tuple]:
    """(path, line_number, level, code, field) for one stock file."""
    if not path.endswith(".csv"):
        return []
    if content == "":
        return [(path, None, "ERROR", "EMPTY_FILE", None)]
    rows = _csv_rows(content)
    header = [h.strip() for h in rows[0]] if rows else []
    missing = [c for c in STOCK_COLUMNS if c not in header]
    if missing:
        return [(path, None, "ERROR", "MISSING_COLUMNS", ",".join(missing))]
    out = []
    for n, row in enumerate(rows[1:], start=1):
        values = {c: (row[header.index(c)] if header.index(c) < len(row) else None) for c in STOCK_COLUMNS}
        for c in STOCK_COLUMNS:
            if values[c] is None or values[c].strip() == "":
                out.append((path, n, "ERROR", "BLANK_FIELD", c))
        q = (values["quantity_on_hand"] or "").strip()
        if not re.fullmatch(r"[+-]?[0-9]+", q):
            out.append((path, n, "ERROR", "INVALID_QUANTITY", "quantity_on_hand"))
        elif int(q) < 0:
            out.append((path, n, "WARNING", "NEGATIVE_QUANTITY", "quantity_on_hand"))
    return out


def landed_stock(path: str, content: str, business_date) -> list[tuple]:
    rows = _csv_rows(content)
    header = [h.strip() for h in rows[0]]
    out = []
    for n, row in enumerate(rows[1:], start=1):
        def get(c):
            i = header.index(c)
            v = row[i].strip() if i < len(row) else ""
            return v if v != "" else None
        q = get("quantity_on_hand")
        qty = int(q) if q is not None and re.fullmatch(r"[+-]?[0-9]+", q) else None
        out.append((path, business_date, n, get("warehouse_id"), get("date"), get("sku"), qty))
    return out
