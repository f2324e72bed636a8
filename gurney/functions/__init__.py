"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from gurney.functions.text import (
    strip_space,
    clean_text,
    parse_day,
    plain_double,
    parse_count,
    parse_number,
    whole_number,
    normalise_status,
    status_from_classes,
    region_label,
)
from gurney.functions.dates import week_ending_sunday, weekday_index, week_date
