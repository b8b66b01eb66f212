"""Session helpers: where jobs keep their state, and a ready-made local session.

Jobs that write tables, checkpoints or staged folders put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that setting
must point at shared storage (HDFS, S3, ...); a machine-local folder would lose
state when an executor or the driver host goes away. Only a local session with no
setting gets a fresh temporary folder, which is what tests and laptop runs want.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_LOCAL_RUN_ROOTS: dict[int, str] = {}


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared state folder for this session.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local, a
    fresh temporary folder is created once per session and registered as the
    checkpoint folder; on any other master an unset folder is an error.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running keyflow jobs")
    key = id(spark.sparkContext)
    if key not in _LOCAL_RUN_ROOTS:
        _LOCAL_RUN_ROOTS[key] = tempfile.mkdtemp(prefix="keyflow-")
        spark.sparkContext.setCheckpointDir(_LOCAL_RUN_ROOTS[key])
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that ``path`` names; failures to look are raised."""
    found, files = _file_system(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; False for a file and if there is nothing."""
    found, files = _file_system(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, none if it doesn't exist."""
    found, files = _file_system(spark, folder)
    return [child.getPath().getName() for child in files.listStatus(found)] if files.exists(found) else []


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file that is newer than every other file in its folder, as streams read files by age."""
    found, files = _file_system(spark, path)
    folder = found.getParent()
    newest = max((f.getModificationTime() for f in files.listStatus(folder)), default=0) if files.exists(folder) else 0
    while True:
        out = files.create(found)
        out.write(bytearray(text.encode()))
        out.close()
        if files.getFileStatus(found).getModificationTime() > newest:
            return
        time.sleep(0.005)


class OwnFolders:
    """Result folders that this object wrote, which it may therefore remove once they are replaced."""

    def __init__(self) -> None:
        self._written: set[str] = set()

    def write(self, df: DataFrame, path: str) -> str:
        """Write ``df`` as Parquet to ``path``, a new folder."""
        df.write.parquet(path)
        self._written.add(path)
        return path

    def add(self, paths: Iterable[str]) -> None:
        """Count folders as written by this object."""
        self._written.update(paths)

    def publish(self, df: DataFrame, path: str) -> None:
        """Write a small ``df`` so that ``path`` appears at once, with all of it."""
        hidden = f"{path.rsplit('/', 1)[0]}/_new-{uuid.uuid4().hex}"
        df.coalesce(1).write.parquet(hidden)
        source, files = _file_system(df.sparkSession, hidden)
        if not files.rename(source, _file_system(df.sparkSession, path)[0]):
            raise OSError(f"could not publish {path}")

    def remove(self, spark: SparkSession, paths: list[str]) -> list[str]:
        """Remove those of ``paths`` that this object wrote; the others stay and are returned."""
        for path in self._written.intersection(paths):
            found, files = _file_system(spark, path)
            files.delete(found, True)
        return [path for path in paths if path not in self._written]


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for results that several outputs are derived from.

    Unlike a cached table it takes no executor memory or disk and survives their loss.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name that no earlier run used, under the shared state folder."""
    return f"{shared_dir(spark)}/keyflow/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "keyflow") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
