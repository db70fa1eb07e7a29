"""Splitting one CSV line into fields, JVM-side, with double-quote rules.

A line is split on commas outside double quotes, from the left. Spaces outside quotes are trimmed,
quotes are removed wherever they stand, and ``""`` inside quotes stands for one ``"``. A field without
quotes that equals one of the NULL tokens is NULL; a quoted one keeps its text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted part; one that is not closed runs to the end of the line.
_QUOTED = '"((?:[^"]++|"")*+)(?:"|$)'
# A field with the comma before it, read from the left.
_FIELD = f',((?:[^",]++|{_QUOTED})*+)'


def strip_line(line: Column, first_line: Column) -> Column:
    """Drop one trailing CR and, on the first line of a file, a leading byte-order mark."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(first_line, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def raw_fields(line: Column) -> Column:
    """The line's fields as written (quotes and padding kept), as ``array<string>``."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def field_values(line: Column, null_tokens: Sequence[str]) -> Column:
    """All field values of a line, as ``array<string>``."""
    tokens = list(null_tokens)

    def clean(tok: Column) -> Column:
        t = F.trim(tok)
        plain = F.regexp_replace(F.regexp_replace(t, _QUOTED, "$1"), '""', '"')
        return F.when(t.contains('"'), plain).when(t.isin(tokens), F.lit(None)).otherwise(t)

    return F.transform(raw_fields(line), clean)
