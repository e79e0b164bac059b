"""String, number and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as the listing writes it: optional sign and ASCII digits,
# optionally surrounded by white space.  '', '12.0', '1_000' and 'x3' fail.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# ISO-8601 timestamps with an offset; seconds, their fraction and the offset's minutes may be missing.
ISO_WITH_OFFSET = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)$"


def parse_long(text: Column) -> Column:
    """Text -> BIGINT, null unless it is a whole integer within 64 bits."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def basename(url: Column) -> Column:
    """Text after the last '/', query string and fragment kept."""
    return F.substring_index(url, "/", -1)


def url_host(url: Column) -> Column:
    """Lower-cased host between '://' and the next '/', '?', '#' or ':'."""
    host = F.regexp_extract(url, r"://([^/?#:]*)", 1)
    return F.when(url.contains("://"), F.lower(host))


def page_number_text(page: Column) -> Column:
    """Page number written with at least four digits (12345 stays whole)."""
    return F.format_string("%04d", page)


def fill_template(template: Column, *args: Column) -> Column:
    """Fill a printf-style template held in a column, e.g. a category's URL."""
    return F.printf(template, *args)


def iso_instant(text: Column) -> Column:
    """ISO-8601 text with offset -> TIMESTAMP, null when it does not parse."""
    whole = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    whole = F.regexp_replace(whole, r"(:\d\d(?:\.\d+)?[+-]\d\d):?(\d\d)?$", "$1:$2")
    whole = F.regexp_replace(whole, r":$", ":00")
    return F.when(text.rlike(ISO_WITH_OFFSET), whole.try_cast("timestamp"))


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def run_time_text(run_id: Column) -> Column:
    """The time part of a run id ``<category>_<ISO time>``: text after the first '_'."""
    return F.when(F.instr(run_id, "_") > 0, F.substring(run_id, F.instr(run_id, "_") + 1, 1 << 30)).otherwise(F.lit(""))
