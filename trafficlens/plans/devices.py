"""Device history jobs: the document-index load, last-visit patches from view
events, the index count and the wide-column round trip.

Documents are rows keyed by ``id`` (the device id). The table forms here
compute what the document index holds; ``sinks.documents`` and
``sinks.wide_column`` deliver the same rows to a live store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.json import decode_objects
from trafficlens.operators.lateness import arrival_struct
from trafficlens.session import materialize, run_folder
from trafficlens.sinks.wide_column import scan_family, write_cells
from trafficlens.sources.tables import read_table

# Value given to last_visit_dt when history is first loaded.
INITIAL_LAST_VISIT = "2"
DOC_COLUMNS = ["id", "device_id", "new_cid", "first_visit_dt", "last_visit_dt"]
VIEW_SCHEMA = T.StructType([T.StructField("device_id", T.StringType()),
                            T.StructField("create_time", T.StringType())])
# Column family of the wide-column layout.
FAMILY = "o"
CELL_FIELDS = ["new_cid", "first_visit_dt"]


def load_documents(history: DataFrame, initial: str = INITIAL_LAST_VISIT) -> DataFrame:
    """One document per device id; fields copied as text from one of its rows.

    The row is chosen deterministically (smallest (new_cid, first_visit_dt)),
    so loading twice gives the same documents.
    """
    one = history.groupBy("device_id").agg(
        F.min(F.struct("new_cid", "first_visit_dt")).alias("__row"))
    return one.select(F.col("device_id").alias("id"), "device_id", "__row.new_cid",
                      "__row.first_visit_dt", F.lit(initial).alias("last_visit_dt"))


def latest_views(views: DataFrame) -> DataFrame:
    """Per device, ``create_time`` of its last arriving valid view (may be NULL)."""
    decoded = decode_objects(views, "value", VIEW_SCHEMA,
                             keep=["kafka_partition", "kafka_offset", "kafka_ts"])
    valid = decoded.where(F.col("device_id").isNotNull())
    return valid.groupBy("device_id").agg(
        F.max_by(F.struct("create_time"), arrival_struct()).alias("__v")).select(
        "device_id", F.col("__v.create_time").alias("last_visit_dt"))


def patch_documents(docs: DataFrame, patches: DataFrame) -> DataFrame:
    """Partial update by id: patched devices take the new last_visit_dt, other
    fields are kept; devices without a document are inserted."""
    d = docs.alias("d")
    p = patches.alias("p")
    joined = d.join(p, F.col("d.id") == F.col("p.device_id"), "full_outer")
    has_patch = F.col("p.device_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("d.id"), F.col("p.device_id")).alias("id"),
        F.coalesce(F.col("d.device_id"), F.col("p.device_id")).alias("device_id"),
        F.col("d.new_cid").alias("new_cid"), F.col("d.first_visit_dt").alias("first_visit_dt"),
        F.when(has_patch, F.col("p.last_visit_dt")).otherwise(F.col("d.last_visit_dt"))
         .alias("last_visit_dt"))


def device_history_load(spark: SparkSession, data_dir: str,
                        initial: str = INITIAL_LAST_VISIT) -> DataFrame:
    """Documents of the device history snapshot."""
    return load_documents(read_table(spark, data_dir, "device_history"), initial)


def device_last_visit_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after applying the view events' last-visit patches."""
    docs = device_history_load(spark, data_dir)
    return patch_documents(docs, latest_views(read_table(spark, data_dir, "device_views")))


def run_device_index(spark: SparkSession, data_dir: str, client_factory) -> None:
    """Load the history into a document index by id, then apply the view
    patches as partial updates (absent documents are created)."""
    from trafficlens.sinks.keyvalue import write_documents
    write_documents(device_history_load(spark, data_dir), client_factory)
    patches = latest_views(read_table(spark, data_dir, "device_views")).select(
        F.col("device_id").alias("id"), "device_id", "last_visit_dt")
    write_documents(patches, client_factory, partial=True)


def count_documents(docs: DataFrame) -> DataFrame:
    """Documents with a device id, as a one-row table."""
    return docs.where(F.col("device_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("device_count"))


def device_index_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of indexed documents that carry a device id.

    The ids of the patched documents are stored as a columnar index table and read
    back with the ``device_id IS NOT NULL`` filter pushed into the scan.
    """
    index = materialize(device_last_visit_patch(spark, data_dir).select("device_id"), "device_index")
    return count_documents(index)


def to_cells(rows: DataFrame, key: str = "device_id", family: str = FAMILY,
             fields: list[str] | None = None) -> DataFrame:
    """One put per row as cells ``(row_key, family, qualifier, value)``: one cell per
    non-NULL field, the value as UTF-8 bytes."""
    fields = fields or CELL_FIELDS
    stacked = rows.select(F.col(key).alias("row_key"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("qualifier"), F.col(f).cast("string").alias("text"))
        for f in fields])).alias("__c"))
    return stacked.where(F.col("__c.text").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("__c.qualifier").alias("qualifier"),
        F.encode(F.col("__c.text"), "UTF-8").alias("value"))


def from_cells(cells: DataFrame, family: str = FAMILY, fields: list[str] | None = None
               ) -> DataFrame:
    """Scan one family back into one row per key with the given fields as columns."""
    fields = fields or CELL_FIELDS
    wanted = cells.where((F.col("family") == family) & F.col("qualifier").isin(fields))
    pivot = wanted.groupBy("row_key").pivot("qualifier", fields).agg(
        F.max(F.decode(F.col("value"), "UTF-8")))
    return pivot.select("row_key", *fields)


def device_wide_column_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device history written as wide-column cells and scanned back."""
    path = f"{run_folder(spark, 'device_wide_column')}/cells"
    # one row per device, so that its cells never come from different rows
    history = (read_table(spark, data_dir, "device_history").groupBy("device_id")
               .agg(F.max(F.struct(*CELL_FIELDS)).alias("row")).select("device_id", "row.*"))
    write_cells(to_cells(history), path)
    return from_cells(scan_family(spark, path, FAMILY, CELL_FIELDS))


# Reference SQL (DuckDB dialect) for the count, whose value does not depend on
# which history row a document keeps.
DEVICE_INDEX_COUNT_SQL = """
SELECT count(*) AS device_count FROM (
  SELECT device_id FROM device_history
  UNION
  SELECT j->>'$.device_id' FROM (
    SELECT CAST(value AS JSON) AS j FROM device_views
    WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT')
  WHERE j->>'$.device_id' IS NOT NULL)
"""
