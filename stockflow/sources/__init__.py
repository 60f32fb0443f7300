"""Table schemas, typed scans and versioned table publishing."""

from stockflow.sources.published import publish, read_current
from stockflow.sources.schemas import SCHEMAS
from stockflow.sources.tables import SchemaMismatch, StoreTables, load_table

__all__ = ["SCHEMAS", "SchemaMismatch", "StoreTables", "load_table", "publish", "read_current"]
