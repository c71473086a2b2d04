"""Text cleaning and parsing of raw bank-export values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and optionally '.' with one or two digits, whose
# absolute value is below 10^10 (at most ten significant integer digits).
AMOUNT_PATTERN = r"^[+-]?0*[0-9]{1,10}(\.[0-9]{1,2})?\z"
# 'yyyy-mm-dd' with an optional ' hh:mm:ss'.
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def strip(col) -> Column:
    """Remove surrounding white space of any kind, such as no-break spaces and line separators."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+\z", "")


def amount_ok(text: Column) -> Column:
    """The cleaned text is a well-formed amount that fits decimal(12,2); NULL for NULL text."""
    return text.rlike(AMOUNT_PATTERN)


def parse_amount(text: Column) -> Column:
    """decimal(12,2) of a well-formed amount, NULL otherwise."""
    return F.when(amount_ok(text), text.try_cast("decimal(12,2)"))


def parse_datetime(text: Column) -> Column:
    """timestamp_ntz of a real 'yyyy-mm-dd[ hh:mm:ss]' value, NULL otherwise (impossible dates included)."""
    def part(i):
        return F.regexp_extract(text, DATE_PATTERN, i)

    has_time = part(4) != F.lit("")
    hour = F.when(has_time, part(5).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, part(6).cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, part(7).cast("int")).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hour, minute, second
    )
    valid_clock = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(text.rlike(DATE_PATTERN) & valid_clock, made)
