"""Sources and sinks: declared-schema table readers and plain-text files."""

from tallyspark.sources.tables import (
    SCHEMAS,
    corpus_files,
    count_lines,
    number_lines,
    read_table,
    search_terms,
    table_path,
    word_lines,
)
from tallyspark.sources.textfile import kv_lines, kv_scan, kv_sink, text_scan, write_lines
from tallyspark.sources.workspace import checkpoint_root, fresh_path

__all__ = [
    "SCHEMAS",
    "checkpoint_root",
    "corpus_files",
    "count_lines",
    "fresh_path",
    "kv_lines",
    "kv_scan",
    "kv_sink",
    "number_lines",
    "read_table",
    "search_terms",
    "table_path",
    "text_scan",
    "word_lines",
    "write_lines",
]
