"""Session-level settings the jobs rely on.

Stage outputs and lineage cuts go to the shared folder the cluster names in
`spark.checkpoint.dir`; nothing is written to a machine-local folder unless the
session runs in local mode and names no folder at all.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stage tables, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for stage outputs"
            )
        root = tempfile.mkdtemp(prefix="monthline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "monthline", *parts])


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job."""
    return shared_path(spark, job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files under `path` (names, sizes, modification times).

    It changes whenever a file is added, removed or rewritten, so outputs keyed
    by it are never reused for different input.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:20]


def code_digest() -> str:
    """Digest of this library's source, so stored intermediates follow code changes."""
    import hashlib
    from pathlib import Path

    root = Path(__file__).resolve().parent
    h = hashlib.sha1()
    for p in sorted(root.rglob("*.py")):
        h.update(p.relative_to(root).as_posix().encode("utf-8"))
        h.update(p.read_bytes())
    return h.hexdigest()[:12]
