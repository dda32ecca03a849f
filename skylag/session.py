"""Where jobs keep what they store: under the session's checkpoint folder.

On a cluster `spark.checkpoint.dir` names a shared folder (HDFS, object
store) that every executor and a restarted driver can reach; jobs that
write summaries, models or stream progress keep them below it, in a
subfolder named after the job and its input, so a rerun finds its
earlier work.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; an error when none is set.

    The configured folder is preferred over the context's checkpoint folder,
    which carries a per-application suffix: stored results must outlive the
    application so that a restarted driver finds them.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store results need a shared folder")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, input_dir: str, snapshot_of: str | None = None) -> str:
    """Storage folder of one job over one input folder.

    With `snapshot_of` (a table path), the folder also depends on that
    table's files, so stored results are reused only for unchanged input.
    """
    key = input_dir.rstrip("/")
    if snapshot_of is not None:
        key += "|" + input_fingerprint(spark, snapshot_of)
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/skylag/{job}/{tag}"


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of a table's state: its file names, their total size and when the path last changed.

    Takes three calls however many files there are.
    """
    names = sorted(spark.read.format("text").load(path).inputFiles())
    return hashlib.sha1(repr((names, *Files(spark).state(path))).encode("utf-8")).hexdigest()


def stored_result(df: DataFrame, folder: str) -> DataFrame:
    """Write a result to a new subfolder of `folder`, and read it from there."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Files:
    """File operations through Hadoop's FileSystem, so they work on any cluster store."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def rename(self, src: str, dst: str) -> bool:
        s, fs = self._path(src)
        d, _ = self._path(dst)
        parent = d.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        return bool(fs.rename(s, d))

    def delete(self, path: str) -> bool:
        """Delete a folder that the calling job created itself in this run."""
        p, fs = self._path(path)
        return bool(fs.delete(p, True))

    def write_text(self, path: str, text: str) -> None:
        """Create a small file that appears with all of its text; an error if there is one already."""
        if self.exists(path):
            raise FileExistsError(path)
        staged = f"{path}-{uuid.uuid4().hex}.tmp"
        p, fs = self._path(staged)
        out = fs.create(p, False)
        out.write(text.encode("utf-8"))
        out.close()
        if not self.rename(staged, path):
            self.delete(staged)
            raise FileExistsError(path)

    def state(self, path: str) -> tuple[int, int]:
        """Total size of what is under `path`, and when `path` itself was last modified."""
        p, fs = self._path(path)
        return fs.getContentSummary(p).getLength(), fs.getFileStatus(p).getModificationTime()

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly inside a folder."""
        p, fs = self._path(path)
        return [s.getPath().getName() for s in fs.listStatus(p)]
