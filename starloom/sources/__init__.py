"""Source tables: declared schemas, validated readers and typed ingest."""

from starloom.sources.readers import Sources, SchemaDriftError, ingest_sources, read_source
from starloom.sources.schemas import SOURCE_KEYS, SOURCE_REFERENCES, SOURCE_SCHEMAS, SOURCE_TABLES

__all__ = [
    "Sources", "SchemaDriftError", "ingest_sources", "read_source",
    "SOURCE_KEYS", "SOURCE_REFERENCES", "SOURCE_SCHEMAS", "SOURCE_TABLES",
]
