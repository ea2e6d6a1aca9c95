"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library is written for.  AQE re-plans joins at
# run time (broadcasting sides whose measured size is small, splitting skewed
# partitions) and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stage tables, streaming checkpoints, saved models and trial logs live
    under it, so every executor can read what another one wrote.  When the
    setting is unset and Spark runs in local mode (tests, a laptop), a new
    scratch folder is used and recorded in the setting; on a cluster an
    unset setting is an error, since a machine-local folder would not be
    shared.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        import tempfile
        return ensure_shared_dir(spark, tempfile.mkdtemp(prefix="ledgerline-"))
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every node can reach")


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` when set; otherwise set it to ``fallback``."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def source_tag(source: str) -> str:
    """Short stable tag for an input folder, used to keep outputs apart.

    A local path counts from the root; a URI is complete as it stands.
    """
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def run_folder(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """A new folder for one run's output: ``<shared>/<kind>/<name>/<tag>/<uuid>``.

    Every run writes a fresh folder, so no run ever deletes output of another.
    """
    return f"{shared_dir(spark)}/ledgerline/{kind}/{name}/{source_tag(source)}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """A folder that is the same for every run over the same input.

    Used where a later run must find an earlier one's progress, such as a
    streaming checkpoint.
    """
    return f"{shared_dir(spark)}/ledgerline/{kind}/{name}/{source_tag(source)}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerline`` importable in Python workers (``addPyFile``).

    Needed before any pandas function of this package runs on executors.
    The zip is written once per application on the machine that runs the
    driver; Spark hands it to the executors.
    """
    import tempfile
    import zipfile

    app_id = spark.sparkContext.applicationId
    if app_id in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    local = os.path.join(tempfile.mkdtemp(prefix="ledgerline-"), "ledgerline.zip")
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        root = os.path.dirname(package_dir)
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(local)
    _SHIPPED.add(app_id)
