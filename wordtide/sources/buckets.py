"""Read and write Spark bucketed tables in plain directories.

Rows are hash-partitioned by key and sorted within each file. This enables bucket pruning for key
filters, and a join on the key shuffles only the other side. Spark reads bucketing metadata only
from its catalog, so a directory is temporarily registered as an external table to write or open it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources import files

BUCKETS_SETTING = "spark.wordtide.buckets"
MAX_DEFAULT_BUCKETS = 16_384
ROWS_PER_FILE = 2_500_000


def get_num_buckets(spark: SparkSession) -> int:
    """Return the bucket count for writes: ``spark.wordtide.buckets``, or one per shuffle partition.

    If neither is set, default to one per core, since small buckets are never coalesced.
    """
    partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    default = min(
        int(partitions or spark.sparkContext.defaultParallelism), MAX_DEFAULT_BUCKETS
    )
    return int(spark.conf.get(BUCKETS_SETTING, str(default)))


def repartition_by_bucket(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Split ``size`` rows into single-bucket partitions that are small enough to sort in memory."""
    buckets = get_num_buckets(rows.sparkSession)
    return rows.repartition(buckets * (size // (buckets * ROWS_PER_FILE) + 1), key)


def write_buckets(
    rows: DataFrame,
    path: str,
    key: str,
    buckets: int,
    dealt: bool = False,
    **options: str,
) -> None:
    """Write one sorted Parquet file per bucket, or per partition if pre-partitioned (``dealt``)."""
    spark = rows.sparkSession
    rows = rows if dealt else rows.repartition(buckets, key)
    writer = rows.write.options(**options).bucketBy(buckets, key).sortBy(key)
    with _temp_external_table(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))


def read_buckets(
    spark: SparkSession, folders: Sequence[str], schema: str, key: str, buckets: int
) -> DataFrame:
    """Read sibling directories written by :func:`write_buckets` as one bucketed table."""
    parent = files.qualify_path(spark, folders[0].rpartition("/")[0])
    dir_names = ",".join(folder.rpartition("/")[2] for folder in folders)
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets:d} BUCKETS LOCATION :folders",
            args={"folders": f"{parent}/{{{dir_names}}}"},
        )
        return spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    table_name = f"wordtide_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
