"""Bulk load: cells into range-partitioned, key-sorted Parquet files.

The table is split into ranges by start keys (each row goes to the range with
the greatest start key not above it). Cells are shuffled once, by range and key,
so a large range becomes several files that follow each other; every file is
sorted by key. Each family has a folder and Parquet options of its own
(compression, bloom filter, row-group size, dictionary encoding), and key-range
scans prune by folder and by Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from callflow.operators.cells import range_index

DEFAULT_FAMILY_OPTIONS = {
    "compression": "zstd",
    "parquet.bloom.filter.enabled#row_key": "true",
    "parquet.block.size": str(64 * 1024 * 1024),
    "parquet.enable.dictionary": "true",
}


def last_per_cell(cells: DataFrame, order: Sequence[str] = ("file_name", "line_no"),
                  key: Sequence[str] = ("row_key", "family", "qualifier")) -> DataFrame:
    """Collapse cells with equal coordinates, keeping the value of the last line in ``order``."""
    o = F.struct(*[F.col(c) for c in order])
    g = cells.groupBy(*key).agg(F.max_by("value", o).alias("value"))
    return g.select(*key, "value")


def partition_by_ranges(cells: DataFrame, start_keys: Sequence[str]) -> DataFrame:
    """Attach ``range_id`` and deal the cells out by range and key; partitions are key-sorted and follow each other."""
    order = ["range_id", "row_key", "qualifier"]
    return cells.withColumn("range_id", range_index("row_key", start_keys)).repartitionByRange(*order) \
        .sortWithinPartitions(*order)


def bulk_load(cells: DataFrame, start_keys: Sequence[str], path: str,
              family_options: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Write ``cells`` as ``path/family=F/range_id=N`` and return them as written.

    A load never adds to an earlier one: it fails if ``path`` already holds one of its families, so a
    repeated load cannot double cells.
    """
    kept = cells.persist(StorageLevel.DISK_ONLY)
    try:
        for family in sorted(r["family"] for r in kept.select("family").distinct().collect()):
            options = DEFAULT_FAMILY_OPTIONS | dict((family_options or {}).get(family, {}))
            # one family at a time: Spark keeps the files' order only if it begins with the columns of the folders
            partition_by_ranges(kept.where(F.col("family") == family).drop("family"), start_keys) \
                .write.partitionBy("range_id").options(**options).parquet(f"{path}/family={family}")
    finally:
        kept.unpersist()
    schema = StructType([*cells.schema, StructField("range_id", IntegerType())])
    return cells.sparkSession.read.schema(schema).parquet(path)


def range_balance(keys: DataFrame, start_keys: Sequence[str], key_col: str = "row_key") -> DataFrame:
    """Distinct keys per range, for judging a pre-split."""
    return keys.select(key_col).distinct().groupBy(range_index(key_col, start_keys).alias("range_id")) \
        .agg(F.count(F.lit(1)).alias("n_keys"))

