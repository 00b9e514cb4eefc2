"""Source connectors: the operational tables, read with declared schemas."""

from .reader import Source, read_source, read_table, source_as_of, ts_literal
from .schemas import SOURCE_SCHEMAS

__all__ = ["Source", "read_source", "read_table", "source_as_of", "ts_literal", "SOURCE_SCHEMAS"]
