"""Column expressions shared by the operators; all run inside the JVM."""

from presskeep.functions.text import (
    basename,
    fill_template,
    iso_instant,
    page_number_text,
    parse_long,
    run_time_text,
    url_host,
    utc_day,
    utc_hour,
)
from presskeep.functions.jsonld import article_fields, head_scripts, parse_blocks, parse_json_object

__all__ = [
    "article_fields",
    "basename",
    "fill_template",
    "head_scripts",
    "iso_instant",
    "page_number_text",
    "parse_blocks",
    "parse_json_object",
    "parse_long",
    "run_time_text",
    "url_host",
    "utc_day",
    "utc_hour",
]
