"""Where jobs keep the files and tables they make.

A job that writes (an export, a quarantine, a streaming checkpoint) needs a folder that every
executor can reach. The cluster names one in ``spark.checkpoint.dir``; jobs put their output
in a fresh sub-folder of it, so they never overwrite or delete anything that they did not
make in the same run. Only a local session without that setting gets a private temporary
root, which is what tests use.
"""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    master = _conf(spark, "spark.master") or ""
    return master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, without a trailing slash.

    Without the setting, the folder given to ``SparkContext.setCheckpointDir`` counts. On a local
    session that has neither, a temporary folder is created once per application and registered as
    the checkpoint directory. On a cluster one of the two is required, because a machine-local folder
    is not visible to the executors.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    given = spark.sparkContext.getCheckpointDir()
    if given:
        return given.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "(for example hdfs:///tmp/checkpoints) so that jobs can write their output there"
        )
    root = tempfile.mkdtemp(prefix="tablekit-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_ROOTS[app] = root
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, under the shared root, for one run of one job."""
    return f"{shared_root(spark)}/tablekit/{purpose}-{uuid.uuid4().hex[:12]}"


def application_folder(spark: SparkSession, purpose: str) -> str:
    """A path that is stable for the life of the Spark application and unique to it."""
    app = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/tablekit/{purpose}-{app}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    The values are fixed from then on, also those that depend on how rows were dealt out, and a
    later read needs no executor that took part in the write.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes that a task reads at most while :func:`small_tasks` holds, by setting: of files, and of shuffled rows.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": 32 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20}


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextlib.contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile deal their input and shuffled rows out to more and smaller tasks.

    Compressed columns of short values take many times their size once a task sorts them or groups by
    them. Settings that ask for smaller tasks still are kept. Only jobs that end inside are
    helped, so stage what is heavy (:func:`staged`).
    """
    before = {key: spark.conf.get(key) for key in SMALL_TASKS}
    larger = [key for key, most in SMALL_TASKS.items() if _bytes(before[key]) > most]
    try:
        for key in larger:
            spark.conf.set(key, str(SMALL_TASKS[key]))
        yield
    finally:
        for key in larger:
            spark.conf.set(key, before[key])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path.

    Used only for listings and existence checks: metadata, never file contents.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def finished_runs(spark: SparkSession, folder: str) -> dict[str, str]:
    """The path of one finished run for each sub-folder of ``folder`` that has any.

    Work that may be repeated after a failure writes each attempt to ``<name>/run=<token>``. An
    attempt counts once Spark has committed it, and of several the last by name counts.
    """
    fs, root = file_system(spark, folder)
    found: dict[str, str] = {}
    for step in fs.listStatus(root) if fs.exists(root) else ():
        for run in fs.listStatus(step.getPath()) if step.isDirectory() else ():
            path = run.getPath().toString()
            if fs.exists(file_system(spark, f"{path}/_SUCCESS")[1]):
                found[step.getPath().getName()] = max(path, found.get(step.getPath().getName(), ""))
    return found


def new_run(folder: str, name: str) -> str:
    """A path for one attempt at the step ``name`` of ``folder``, as :func:`finished_runs` finds it."""
    return f"{folder.rstrip('/')}/{name}/run={uuid.uuid4().hex[:12]}"
