"""Reading the source tables with their fixed schemas, and the job workspace.

Tables are Parquet files or folders named ``<name>.parquet`` under a data folder. Reads always
pass an explicit schema, so no inference pass runs and filters / projections reach the scan.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnrisk.sources.schemas import SCHEMAS


OUTPUT_SETTING = "spark.txnrisk.output.dir"
#: Raised when written tables change their meaning, so that older ones are not read as new.
LAYOUT = "4"


class SchemaMismatch(ValueError):
    """The stored column set differs from the expected one."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names as stored in the Parquet footers (metadata only)."""
    return spark.read.parquet(path).columns


def column_set_difference(actual: list[str], expected: list[str]) -> tuple[list[str], list[str]]:
    """(missing, extra) column names, each sorted."""
    return sorted(set(expected) - set(actual)), sorted(set(actual) - set(expected))


def read_table(spark: SparkSession, data_dir: str, name: str, check_columns: bool = False) -> DataFrame:
    """Read a known table with its declared schema.

    With ``check_columns`` the stored column set is compared first and a mismatch raises
    :class:`SchemaMismatch` listing the missing and extra names.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    if check_columns:
        missing, extra = column_set_difference(stored_columns(spark, path), schema.fieldNames())
        if missing or extra:
            raise SchemaMismatch(f"{name}: missing={','.join(missing)};extra={','.join(extra)}")
    return spark.read.schema(schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is
    set and Spark runs in local mode, a fresh local folder is created and registered; on a
    cluster an unset folder is an error, since executors must share it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="txnrisk-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """The folder for everything that outlives one application: written tables, models, stream
    checkpoints and the run registry.

    It is ``spark.txnrisk.output.dir`` or else ``spark.checkpoint.dir``, used exactly as given, so
    the next application finds what this one wrote. Without either, results live as long as the
    session's own checkpoint folder.
    """
    given = spark.conf.get(OUTPUT_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    return f"{given.rstrip('/')}/txnrisk" if given else checkpoint_root(spark)


def fingerprint(spark: SparkSession, path: str) -> str:
    """One number for the data files behind a table path: their names, sizes and times of change.
    Spark reads the file list and folds it; no file content is read."""
    try:
        files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
        return str(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())
    except AnalysisException:
        return path


def output_dir(spark: SparkSession, job: str, *inputs: str, params: str = "") -> str:
    """Output folder of a job for the given input tables and parameters.

    The name derives from the inputs' data files and the parameters, so a rerun on unchanged
    inputs addresses the same folder and a changed input gets a new one.
    """
    key = "|".join([*(fingerprint(spark, p) for p in inputs), params, LAYOUT])
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{output_root(spark)}/tables/{job}-{digest}"


def standing_dir(spark: SparkSession, job: str, source: str) -> str:
    """The one place of a job that keeps up with a growing source, whatever files that holds."""
    return f"{output_root(spark)}/standing/{job}-{hashlib.sha1(f'{source}|{LAYOUT}'.encode()).hexdigest()[:16]}"


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` completed (its success marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` to ``path`` unless a completed write is already there, then read it.

    Writing cuts the lineage: later stages start from the stored table, and a lost executor
    recomputes from it instead of from the sources. A rerun on the same inputs reads the same
    rows back and never appends twice.
    """
    if not committed(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job (stream checkpoints, staged writes)."""
    return f"{checkpoint_root(spark)}/scratch/{job}-{uuid.uuid4().hex}"
