"""Scans and sinks: declared schemas, source access and table writers."""

from depotline.sources.schemas import REPLICATED_TABLES, SOURCE_SCHEMAS
from depotline.sources.tables import SourceTables, open_sources

__all__ = ["REPLICATED_TABLES", "SOURCE_SCHEMAS", "SourceTables", "open_sources"]
