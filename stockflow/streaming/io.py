"""Stream sources, an idempotent change-log sink and a drain-to-completion runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.sources.published import Batch, append_batch, has_batches, is_committed, read_batches
from stockflow.sources.schemas import SCHEMAS

BATCH_COL = "_batch"
# Batches from one snapshot of a view to the next.
SNAPSHOT_EVERY = 32


def stream_table(
    spark: SparkSession,
    name: str,
    location: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a store table as a stream of its files, with the declared schema.

    `location` is a folder that receives new files, or a single file (which
    is then read through a filter on its folder).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = location.rstrip("/")
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception as exc:  # an empty landing folder has no files to inspect yet
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise
        files = []
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.split(":", 1)[-1].lstrip("/"))
    if single:
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def change_log_sink(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that appends each micro-batch's rows once per batch id.

    A batch replayed after a restart finds its id already committed and
    writes nothing, so the log neither loses nor doubles a batch.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        append_batch({"changes": df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))}, root, batch=f"{batch_id:012d}")
    return write


def change_schema(stream: DataFrame) -> T.StructType:
    return T.StructType(stream.schema.fields + [T.StructField(BATCH_COL, T.LongType())])


def _generation(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/generation={number:08d}"


def newest_generation(spark: SparkSession, root: str) -> int | None:
    """Number of the last generation with a committed batch; None before the first.

    Generations are numbered without gaps, so doubling and halving finds it in few looks.
    """
    if not has_batches(spark, _generation(root, 0)):
        return None
    low, high = 0, 1
    while has_batches(spark, _generation(root, high)):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        if has_batches(spark, _generation(root, middle)):
            low = middle
        else:
            high = middle
    return low


def _latest_rows(spark: SparkSession, generation: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest row of every key, from a generation's snapshot and the changes after it."""
    rows = read_batches(spark, generation, "snapshot", schema).unionByName(read_batches(spark, generation, "changes", schema))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in schema.fieldNames()])


def latest_rows_sink(root: str, keys: list[str], every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for an update-mode aggregate, read with `latest_by_key`.

    `every` batches form a generation, a folder with a list of its own. The first
    batch of a generation also writes a snapshot, the latest rows of the one before, and
    both are committed together. So neither a batch nor a reader looks at more
    than one snapshot and `every` batches, however long the stream has run. A batch
    replayed after a restart writes nothing.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark, name = df.sparkSession, f"{batch_id:012d}"
        number, place = divmod(batch_id, every)
        generation = _generation(root, number)
        if is_committed(spark, generation, name):
            return
        changes = df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        batch = Batch(spark, generation, name)
        if number and not place:
            batch.write("snapshot", _latest_rows(spark, _generation(root, number - 1), changes.schema, keys))
        batch.write("changes", changes)
        batch.commit()
    return write


def latest_by_key(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current value per key of an update-mode aggregate written by `latest_rows_sink`."""
    return _latest_rows(spark, _generation(root, newest_generation(spark, root) or 0), schema, keys).drop(BATCH_COL)


def drain(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Run a streaming query until the data available now is processed, then stop.

    State and progress live in `checkpoint`; a later call with the same
    checkpoint resumes where this one stopped.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
