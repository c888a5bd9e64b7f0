"""Reading raw extracts and reading and writing the layer tables."""

from tillroll.sources.extracts import extract_path, read_extract, read_source

__all__ = ["extract_path", "read_extract", "read_source"]
