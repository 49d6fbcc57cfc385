"""Reading source tables and storing results."""

from snapwide.sources.tables import (SOURCE_SCHEMAS, SourceTables, load_sources,
                                     read_source, read_source_stream)

__all__ = ["SOURCE_SCHEMAS", "SourceTables", "load_sources", "read_source",
           "read_source_stream"]
