"""A table kept as numbered snapshot folders, switched atomically for readers.

Without a transactional table format, a table that must be rewritten in place
(deduplicated, merged into, compacted) is stored as ``<root>/v=<n>`` folders.
A new snapshot is written completely (ending with ``_SUCCESS``) before it
becomes visible; readers always take the newest complete snapshot, so they see
the table before or after a rewrite, never between.  Older snapshots stay for
readers that are still on them; expiring them is an operator's decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Numbers of the snapshots under ``root`` (only complete ones by default), ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def current_path(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete snapshot."""
    vs = versions(spark, root)
    if not vs:
        raise FileNotFoundError(f"no snapshot under {root}")
    return snapshot_path(root, vs[-1])


def next_path(spark: SparkSession, root: str) -> str:
    """Where the next snapshot goes, past unfinished ones too."""
    vs = versions(spark, root, complete=False)
    return snapshot_path(root, vs[-1] + 1 if vs else 0)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot."""
    return spark.read.parquet(current_path(spark, root))


def write_next(df: DataFrame, root: str, max_records_per_file: int | None = None) -> int:
    """Write ``df`` as the next snapshot and return its number.

    ``df`` may read the current snapshot: the new one goes to a new folder.
    """
    spark = df.sparkSession
    vs = versions(spark, root, complete=False)  # skip past unfinished ones too
    nxt = (vs[-1] + 1) if vs else 0
    w = df.write.mode("errorifexists")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.parquet(snapshot_path(root, nxt))
    return nxt


def file_count(spark: SparkSession, root: str, version: int) -> int:
    fs, _, jvm = _fs(spark, root)
    p = jvm.org.apache.hadoop.fs.Path(snapshot_path(root, version))
    return sum(1 for st in fs.listStatus(p) if st.getPath().getName().endswith(".parquet"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def commit_folder(df: DataFrame, final_path: str, max_records_per_file: int = 0, beside: dict[str, DataFrame] | None = None) -> bool:
    """Write ``df`` to ``final_path`` all at once, unless it is already there.

    Tables ``beside`` it become subfolders in the same step; readers of ``df`` skip
    those whose names start with an underscore.

    The rows go to a hidden attempt folder beside the target (ignored by
    readers, as its name starts with an underscore), which is then renamed
    into place.  A retry of a write that already committed does nothing and
    returns False, and nothing is ever deleted.
    """
    import uuid

    spark = df.sparkSession
    fs, final, jvm = _fs(spark, final_path)
    done = jvm.org.apache.hadoop.fs.Path(final, "_SUCCESS")
    if fs.exists(done):
        return False
    if fs.exists(final):
        raise OSError(f"{final_path} exists but was never completed; move it away to write it again")
    parent = final.getParent()
    fs.mkdirs(parent)
    attempt = jvm.org.apache.hadoop.fs.Path(parent, f"_attempt-{final.getName()}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").option("maxRecordsPerFile", int(max_records_per_file)).parquet(attempt.toString())
    for name, table in (beside or {}).items():
        table.write.parquet(f"{attempt.toString()}/{name}")
    if not fs.rename(attempt, final):
        if fs.exists(done):
            return False  # another attempt committed first
        raise OSError(f"could not commit {final_path}")
    return True


def newest_child(spark: SparkSession, path: str, holding: str) -> str | None:
    """The folder below ``path`` that was written last, of those with a complete table ``holding``."""
    fs, parent, jvm = _fs(spark, path)
    if not fs.exists(parent):
        return None
    children = sorted(fs.listStatus(parent), key=lambda st: -st.getModificationTime())
    for child in (st.getPath() for st in children if st.isDirectory()):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(child, f"{holding}/_SUCCESS")) and not child.getName().startswith("_"):
            return child.toString()
    return None


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` if it doesn't exist, so that a stream can start reading it."""
    fs, folder, _ = _fs(spark, path)
    fs.mkdirs(folder)
    return path


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file, which appears whole."""
    fs, target, jvm = _fs(spark, path)
    hidden = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}")
    out = fs.create(hidden, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    fs.rename(hidden, target)
