"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthline import session


ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(rows: DataFrame, job: str, batch_bytes: int | None = None) -> DataFrame:
    """The rows, written to the shared folder and read back: later steps don't compute them again.

    batch_bytes bounds the batches that Python steps get while the rows are computed; the
    session's own setting holds where it is not given, and again afterwards.
    """
    spark = rows.sparkSession
    path = session.fresh_path(spark, job)
    usual = spark.conf.get(ARROW_BYTES)
    if batch_bytes:
        spark.conf.set(ARROW_BYTES, str(batch_bytes))
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(ARROW_BYTES, usual)
    return spark.read.schema(rows.schema).parquet(path)
