"""Spark session defaults and the shared folders that jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on disk: de-duplication keeps an entry for every id.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_DIR_KEY = "spark.shelfwise.output.dir"


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name storage every executor can reach, so
    it is required there. Only a local master gets a private folder when the
    setting is absent.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs save their tables: ``spark.shelfwise.output.dir`` or a folder under the checkpoint root."""
    configured = _conf(spark, OUTPUT_DIR_KEY)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/shelfwise-output"


def source_output_dir(spark: SparkSession, source_dir: str, stage: str) -> str:
    """Stable output folder of one stage for one source folder, so reruns replace it."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    name = source_dir.rstrip("/").rsplit("/", 1)[-1] or "source"
    return f"{output_root(spark)}/{name}-{tag}/{stage}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark)}/shelfwise-scratch/{name}-{uuid.uuid4().hex}"


def saved(spark: SparkSession, df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back: it is computed once and outlives executors.

    ``options`` are further options of the Parquet writer.
    """
    path = scratch_dir(spark, name)
    df.write.options(compression="zstd", **(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_together(actions, max_workers: int = 8) -> list:
    """Run independent Spark actions as concurrent jobs and return their results in order.

    Many small jobs (one write per table or per result) leave most cores idle
    when run one after another; submitted together, the scheduler interleaves
    their tasks. The first failure is raised once every action has ended.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(actions)))) as pool:
        futures = [pool.submit(a) for a in actions]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]
