"""Column expressions shared by every job. All run inside the JVM."""

from tolltally.functions.text import (
    default_if_empty, default_if_null, remove_first, strip_control_edges,
    ticket_field_array, strip_pipe_margin, bytes_to_text,
)
from tolltally.functions.dates import (
    parse_day_first_date, parse_clock_seconds, utc_date, yyyymmdd, hhmmss,
    format_timestamp_millis, format_date,
)
from tolltally.functions.keys import joined_key
from tolltally.functions.money import ceil_cost
