"""Dates carried in file names and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"\d{4}-\d{2}-\d{2}"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null when it is not a valid calendar date."""
    return F.when(text.rlike(rf"^{ISO_DATE}$"), F.try_to_date(text, "yyyy-MM-dd"))


def named_file_date(path: Column, prefix: str, extension: str) -> Column:
    """Business date of a feed file named ``<prefix>_<source>_<yyyy-MM-dd>.<extension>``.

    Order files are ``pos_<store>_<date>.json`` and stock files
    ``wh_<warehouse>_<date>.csv``. Other names, and impossible dates, give null.
    """
    pattern = rf"(?:^|/){prefix}_[^_/]+_({ISO_DATE})\.{extension}$"
    return F.try_to_date(F.regexp_extract(path, pattern, 1), "yyyy-MM-dd")


def order_file_date(path: Column) -> Column:
    return named_file_date(path, "pos", "json")


def stock_file_date(path: Column) -> Column:
    return named_file_date(path, "wh", "csv")


def suffix_date(path: Column) -> Column:
    """Date after the last '_' of a file name, cut at the first '.'; null when not a date."""
    name = base_name(path)
    after = F.substring_index(name, "_", -1)
    token = F.substring_index(after, ".", 1)
    return iso_date(token)


def compact_date(date: Column) -> Column:
    """``yyyyMMdd`` text of a date."""
    return F.date_format(date, "yyyyMMdd")
