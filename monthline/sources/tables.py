"""Reading and writing tables.

A folder of input tables holds one Parquet file (or folder) per table, named
`<table>.parquet`. Readers pass an explicit schema so that types are never
inferred again between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthline.columns import ENTRY_SCHEMA, MANIFEST_SCHEMA, SPECS_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read one named table from a folder of Parquet tables."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_entry_records(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered sheet rows, with their 16 columns in declared order and types."""
    return read_table(spark, folder, "entry_records", ENTRY_SCHEMA)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per announced delivery file."""
    return read_table(spark, folder, "delivery_manifest", MANIFEST_SCHEMA)


def read_specs(spark: SparkSession, folder: str) -> DataFrame:
    """The named series catalog."""
    return read_table(spark, folder, "series_specs", SPECS_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV with a header row under a fixed schema.

    Quoted fields may hold commas and quotes; text such as 'NA' stays text.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Overwrite a table at `path` in Parquet (default) or CSV with a header."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_marker(spark: SparkSession, path: str, **fields) -> bool:
    """Write a small JSON marker file; its presence records that a step completed.

    The file is written under a temporary name and then renamed, so a reader
    sees either no marker or a complete one. Markers are written once: when one
    already exists it is kept (and False is returned).
    """
    import json
    import uuid

    body = json.dumps({k: str(v) for k, v in fields.items()} or {"done": "true"})
    fs, target, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(body.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(tmp, target):
        fs.delete(tmp, False)
        return False
    return True


def read_marker(spark: SparkSession, path: str):
    """The marker fields written at `path`, or None when the step never completed."""
    import json

    fs, target, jvm = _fs(spark, path)
    if not fs.exists(target) or fs.getFileStatus(target).isDirectory():
        return None
    stream = fs.open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))


def latest_marker(spark: SparkSession, folder: str):
    """The marker with the greatest name in `folder` (markers named by version), or None."""
    fs, target, jvm = _fs(spark, folder)
    if not fs.exists(target):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(target)
                   if not st.getPath().getName().endswith(".tmp"))
    return read_marker(spark, f"{folder}/{names[-1]}") if names else None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself."""
    fs, target, _ = _fs(spark, path)
    fs.delete(target, True)


def first_row(df: DataFrame):
    """The single row of a one-row aggregate."""
    return df.limit(1).collect()[0]


__all__ = [
    "table_path", "read_table", "read_entry_records", "read_manifest", "read_specs",
    "read_csv", "write_table", "write_marker", "read_marker", "latest_marker",
    "remove_folder", "first_row",
]
