"""Column expressions: missing-value tokens, lenient parsing, calendar parts."""

from labtrail.functions.calendar import (
    date_id, day_name, day_of_week, is_weekend, iso_week, month_name,
)
from labtrail.functions.parse import (
    NUMBER_PATTERN, TIMESTAMP_PATTERN, minutes_between, parse_number,
    parse_timestamp, turnaround_minutes, written_date,
)
from labtrail.functions.text import (
    MISSING_TOKENS, fold_text, is_missing, normalize_header_name,
    normalize_name_column, null_missing,
)
