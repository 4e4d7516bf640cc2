"""Tables that a stream rewrites once per micro-batch, or a job once per run.

Version ``n`` of a table is written to ``<base>/version=<n>`` when micro-batch
``n`` commits, then recorded in ``<base>/_manifest``. A micro-batch that is
replayed after a failure has the same number, so it rewrites the same
version: the result is the same whether or not the first attempt finished.
Readers take the highest recorded version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.streaming.changelog import is_missing_path


def _manifest(base: str) -> str:
    return f"{base}/_manifest"


def _committed(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """The highest recorded version (below ``before`` when given), or None when there is none."""
    try:
        manifest = spark.read.parquet(_manifest(base))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    if before is not None:
        manifest = manifest.where(F.col("version") < before)
    return manifest.agg(F.max("version")).first()[0]


def latest_version(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (below ``before`` when given), or None when there is none."""
    version = _committed(spark, base, before)
    return None if version is None else spark.read.parquet(f"{base}/version={version}")


def next_version(spark: SparkSession, base: str) -> int:
    """The number after the newest committed version, 0 for a new table."""
    version = _committed(spark, base)
    return 0 if version is None else version + 1


def commit_version(df: DataFrame, base: str, version: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as version ``version``, in folders by ``partition_by`` if given, and record it."""
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(f"{base}/version={version}")
    spark.createDataFrame([(version,)], "version BIGINT").write.mode("append").parquet(_manifest(base))
