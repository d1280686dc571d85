"""String expressions used to decode messages and payloads."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020.
_CONTROLS = "".join(map(chr, range(0x21)))
# At the start of the text or after a line feed or form feed: a run of
# characters U+0000 to U+0020 other than those two, then a pipe.
_PIPE_MARGIN = r"(\A|[\n\f])[\x00-\x09\x0B\x0D-\x20]*\|"


def default_if_null(c: Column, default) -> Column:
    """The value, or ``default`` when it is NULL."""
    return F.coalesce(c, default if isinstance(default, Column) else F.lit(default))


def default_if_empty(c: Column, default) -> Column:
    """The string, or ``default`` when it is NULL or ''. Blanks are kept."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(F.nullif(c, F.lit("")), d)


def remove_first(c: Column, literal: str) -> Column:
    """Remove the first occurrence of ``literal`` wherever it is."""
    return F.array_join(F.split(c, re.escape(literal), 2), "")


def strip_control_edges(c: Column) -> Column:
    """Trim every character up to U+0020 from both ends."""
    return F.btrim(c, F.lit(_CONTROLS))


def ticket_parts(value: Column, tag: str) -> Column:
    """Split a ticket message into its fields, however many there are.

    The first ``tag`` anywhere is removed (the tag is optional), the ends are
    trimmed of control characters and blanks, trailing ';' are dropped, and
    the rest is split on ';' with no quoting.
    """
    return F.split(F.rtrim(strip_control_edges(remove_first(value, tag)), F.lit(";")), ";", -1)


def ticket_field_array(value: Column, tag: str, n_fields: int) -> Column:
    """The fields of a ticket message (:func:`ticket_parts`) if there are exactly ``n_fields``, else NULL."""
    parts = ticket_parts(value, tag)
    return F.when(F.size(parts) == n_fields, parts)


def strip_pipe_margin(c: Column) -> Column:
    """Remove each line's margin of blanks ending in a pipe."""
    return F.regexp_replace(c, _PIPE_MARGIN, "$1")


def bytes_to_text(data: Column) -> Column:
    """Bytes as UTF-8 when valid, else as ISO-8859-1; ASCII is unchanged."""
    as_utf8 = F.try_validate_utf8(data.cast("string"))
    return F.coalesce(as_utf8, F.decode(data, "ISO-8859-1"))
