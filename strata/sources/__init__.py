"""Where rows come from and where they are stored: delivered files, landed tables, catalog tables."""

from strata.sources.catalog import (
    append_table,
    ensure_namespace,
    namespace_of,
    read_table,
    replace_table,
    table_exists,
)
from strata.sources.files import RAW_SCHEMA, read_delimited
from strata.sources.landed import landing_files, municipio_changes, municipio_lines

__all__ = [
    "append_table",
    "ensure_namespace",
    "namespace_of",
    "read_table",
    "replace_table",
    "table_exists",
    "RAW_SCHEMA",
    "read_delimited",
    "landing_files",
    "municipio_changes",
    "municipio_lines",
]
