"""Where jobs keep checkpoints, models, stream progress and output tables.

Everything lives under one shared folder so that every executor and a later
process can read it:

* ``spark.clickforge.output.root`` when the session sets it;
* otherwise ``<spark.checkpoint.dir>/clickforge``, the shared folder the
  cluster names for checkpoints;
* a local session without either gets a fresh temporary folder, which is also
  registered as its checkpoint directory.  A cluster session without either
  is an error: a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.clickforge.output.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a reliable checkpoint directory and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs")
    folder = tempfile.mkdtemp(prefix="clickforge-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for models, stream progress and tables written by the jobs."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ensure_checkpoint_dir(spark)
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    root = base.rstrip("/") + "/clickforge"
    spark.conf.set(OUTPUT_ROOT_CONF, root)
    return root


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """Output folder for one input folder, so models of different inputs never mix."""
    norm = source_dir.rstrip("/")
    tag = os.path.basename(norm) or "data"
    place = norm if "://" in norm else os.path.abspath(norm)  # a URI doesn't depend on the folder
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{tag}-{digest}"


_OWN_FOLDERS: set[str] = set()


def own_folder(path: str) -> str:
    """Note that the calling code creates ``path`` now; only such folders can be removed."""
    _OWN_FOLDERS.add(path)
    return path


def is_own_folder(path: str) -> bool:
    """Whether this process created ``path`` and hasn't removed it."""
    return path in _OWN_FOLDERS


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process created; any other path is an error."""
    if path not in _OWN_FOLDERS:
        raise ValueError(f"{path} was not created by this process")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
    _OWN_FOLDERS.discard(path)


def join_path(base: str, *parts: str) -> str:
    """Join a (possibly URI) base path with relative parts using '/'."""
    out = base.rstrip("/")
    for p in parts:
        out += "/" + p.strip("/")
    return out


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Functions of the package run inside executors (``mapInPandas``), and
    Python pickles them by module reference, so the workers need the
    package.  It is zipped into a fresh temporary folder on the driver and
    added with ``addPyFile``, Spark's way of distributing Python code.
    """
    import zipfile

    sc = spark.sparkContext
    with _SHIP_LOCK:
        app = sc.applicationId
        if app in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="clickforge-pkg-")
        archive = os.path.join(folder, "clickforge.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _SHIPPED.add(app)
