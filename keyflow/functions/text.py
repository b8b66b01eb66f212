"""Column expressions for text lines and vote lines.

Splitting follows ``java.lang.String.split``: the delimiter is matched exactly,
leading and repeated delimiters give empty pieces, trailing empty pieces are
dropped, an empty input gives one empty piece and an input made only of
delimiters gives none. Spark's ``split`` keeps trailing empties, so the trailing
run is stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colours a vote may name, after lower-casing.
ALLOWED_COLOURS = ["green", "blue", "red"]


def split_dropping_trailing(text: Column, delimiter: str) -> Column:
    """Split at every ``delimiter`` (a single literal character), dropping trailing empty pieces."""
    quoted = re.escape(delimiter)
    stripped = F.rtrim(text, F.lit(delimiter))
    return F.when((F.length(stripped) == 0) & (F.length(text) > 0), F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1)
    )


def line_tokens(value: Column) -> Column:
    """Tokens of a text line: lower-cased, split at single spaces (see module doc)."""
    return split_dropping_trailing(F.lower(value), " ")


def vote_fields(value: Column) -> Column:
    """Comma-separated fields of a vote line, lower-cased, trailing empty fields dropped."""
    return split_dropping_trailing(F.lower(value), ",")


def vote_class(value: Column, fields: Column) -> Column:
    """Classify a vote line by its ``vote_fields``: 'rejected', 'filtered' or 'accepted'.

    A null line or a comma line without a colour field is rejected (a strict
    reader would stop on it); a line without a comma or naming a colour outside
    the allow-list is filtered; anything else is an accepted vote.
    """
    return (
        F.when(value.isNull(), F.lit("rejected"))
        .when(~value.contains(","), F.lit("filtered"))
        .when(F.size(fields) < 2, F.lit("rejected"))
        .when(F.get(fields, 1).isin(ALLOWED_COLOURS), F.lit("accepted"))
        .otherwise(F.lit("filtered"))
    )


def vote_reject_reason(value: Column) -> Column:
    """Why a rejected vote line was rejected: 'null_value' or 'missing_colour'."""
    return F.when(value.isNull(), F.lit("null_value")).otherwise(F.lit("missing_colour"))
