"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation with no Python evaluation."""

from encore.functions.columns import (
    EPOCH,
    arrival_order,
    blank_to_null,
    calendar_parts,
    cast_value,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    exact_decimal,
    hash_key,
    is_blank,
    nan_to_null,
    round_to_scale,
    timestamp_text,
    truncate_to_width,
    utc_day,
    weekday_number,
    whole_number,
)
