"""Masking of personal data in order records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every run of eleven ASCII digits, scanned left to right without overlap:
# digits 1-3 and 8-11 are kept, 4-7 become asterisks.
PHONE_PATTERN = r"([0-9]{3})[0-9]{4}([0-9]{4})"
PHONE_REPLACEMENT = "$1****$2"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_name(name: Column | str) -> Column:
    """First character followed by ``***``; empty gives ``***``, null stays null."""
    name = _col(name)
    return F.concat(F.substring(name, 1, 1), F.lit("***"))


def mask_phone(phone: Column | str) -> Column:
    """Hide digits 4-7 of every eleven-digit run; shorter numbers stay as they are."""
    return F.regexp_replace(_col(phone), PHONE_PATTERN, PHONE_REPLACEMENT)
