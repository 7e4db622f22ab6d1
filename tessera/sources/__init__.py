"""Readers and writers: stored tables, raw delimited exports, document text and report sinks."""
from tessera.sources.tables import load

__all__ = ["load"]
