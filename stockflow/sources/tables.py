"""Typed scans of the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockflow.sources.published import read_batches
from stockflow.sources.schemas import DEFAULTS, SCHEMAS


class SchemaMismatch(TypeError):
    """A stored column has a type other than the declared one."""


def _same_type(declared: T.DataType, stored: T.DataType) -> bool:
    # Compare ignoring nullability, which Parquet writers set freely.
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        d = {f.name: f.dataType for f in declared.fields}
        s = {f.name: f.dataType for f in stored.fields}
        return d.keys() == s.keys() and all(_same_type(d[k], s[k]) for k in d)
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(declared.elementType, stored.elementType)
    return declared == stored


def load_table(
    spark: SparkSession,
    name: str,
    location: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan one store table with its declared schema.

    Values are kept exactly as stored. A column that a file lacks takes its
    declared default in that file's rows only, whatever other files of the folder
    hold; stored nulls stay null. A column that any file stores with another type
    raises SchemaMismatch instead of being cast. That check reads the footers of all files in a
    distributed job; the scan itself is a plain columnar read, so filters and column pruning still reach
    the files.
    """
    schema = SCHEMAS[name]
    reader = spark.read.format(format).options(**(options or {}))
    if format in ("csv", "json"):
        # Text formats carry no types: parse straight into the declared schema.
        return reader.schema(schema).load(location)
    try:
        found = reader.option("mergeSchema", True).load(location).schema
    except Exception as error:
        if "CANNOT_MERGE_SCHEMA" in str(error) or "CANNOT_MERGE_INCOMPATIBLE" in str(error):
            raise SchemaMismatch(f"{name}: files disagree on a column's type") from error
        raise
    stored = {field.name: field.dataType for field in found}
    for field in schema:
        if field.name in stored and not _same_type(field.dataType, stored[field.name]):
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return reader.schema(_with_defaults(name, schema)).load(location)


def _with_defaults(name: str, schema: T.StructType) -> T.StructType:
    """The schema with its defaults as Spark keeps those of columns added to a table later."""
    defaults = DEFAULTS.get(name, {})
    return T.StructType([
        T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": f"CAST({defaults[f.name]!r} AS {f.dataType.simpleString()})"})
        if f.name in defaults else f for f in schema])


class StoreTables:
    """The store tables of one folder, each read lazily by its schema.

    The folder holds one `<name>.parquet` file or directory per table. Given the
    root under which documents are posted, both line tables include the
    lines committed there.
    """

    def __init__(self, spark: SparkSession, location: str, format: str = "parquet", posted: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.format = format
        self.posted = posted

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.{self.format}"

    def load(self, name: str) -> DataFrame:
        stored = load_table(self.spark, name, self.path(name), self.format)
        if self.posted and name in ("receipt_lines", "invoice_lines"):
            return stored.unionByName(read_batches(self.spark, self.posted, name, SCHEMAS[name]))
        return stored

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.load(name)
        raise AttributeError(name)
