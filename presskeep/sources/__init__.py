"""Readers for the archive tables, snapshot files and saved pages."""
from presskeep.sources.tables import ARCHIVE_TABLES, read_table

__all__ = ["ARCHIVE_TABLES", "read_table"]
