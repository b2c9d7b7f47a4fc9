"""Column expressions that decode one pipe-delimited meter message.

All of them are built-in Spark expressions, so decoding runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of every field: codes 0 to 32.
TRIMMED_CHARS = "".join(chr(c) for c in range(33))

# Characters deleted anywhere in a field after trimming: tab and newline.
DELETED_CHARS = "\t\n"

CONTROL_CHARACTER = r"[\x00-\x1F]"

# yyyy-M-d H:m:s with an optional fraction of any length.
TIMESTAMP_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(\.\d+)?\z"

FIELD_SEPARATOR = r"\|"
MIN_FIELDS = 8


def clean_text(col: Column) -> Column:
    """Clean one field the way the message decoder does; null stays null.

    Trims characters of code 0-32 from both ends, then deletes every tab and
    newline; inner spaces and carriage returns stay. Character-set trim and
    plain replacement, which leaves a text without these characters as it is,
    avoid running a regular expression or a look-up per character.
    """
    text = F.btrim(col, F.lit(TRIMMED_CHARS))
    for char in DELETED_CHARS:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def split_payload(payload: Column) -> Column:
    """Split a payload on the pipe, keeping empty and trailing fields."""
    return F.split(payload, FIELD_SEPARATOR, -1)


def clean_parts(payload: Column, parts: Column) -> Column:
    """The fields of a payload, cleaned; ``parts`` are the same fields as they came.

    Few payloads hold anything to remove, and one look at the whole text tells which.
    """
    blank_ends = payload.contains(" |") | payload.contains("| ") | payload.startswith(" ") | payload.endswith(" ")
    unclean = blank_ends | payload.rlike(CONTROL_CHARACTER)
    return F.when(unclean, F.array(*[clean_text(F.get(parts, i)) for i in range(MIN_FIELDS)])).otherwise(parts)


def field_count(parts: Column) -> Column:
    """Number of fields; 0 for a null payload."""
    return F.coalesce(F.size(parts), F.lit(0))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s[.fraction]`` as UTC, truncated to microseconds.

    Returns null for any other shape, an impossible calendar date, or a time
    of day out of range.
    """
    # Once the shape is checked, the cast itself judges the date and the clock and cuts the fraction.
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and one d/D/f/F suffix; null for anything else.

    ``text`` is cleaned. Besides such numbers the cast takes only words for infinity and NaN, which are not finite,
    and hexadecimal numbers, which have an x.
    """
    value = text.try_cast("double")
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(finite & ~text.contains("x") & ~text.contains("X"), value)
