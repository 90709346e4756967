"""The keyed sample table that serving reads: one reading per account and time.

Arrivals may repeat, disagree, spell an account's id differently or carry
seconds for milliseconds.  The greatest reading of a key wins whatever the
order of arrival, so merging the same rows again changes nothing.

Files are laid out by 30-day period and by a hash of the account, and sorted by
account and time inside: an account's newest samples take a few row groups, and
a merge rewrites only the parts that its arrivals touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.functions.columns import axes_valid
from motionlens.operators.selection import LATEST_N, latest_samples_for_user
from motionlens.session import run_folder
from motionlens.sources.tables import stored

PERIOD_MS = 30 * 86_400_000
BUCKETS = 64
LAYOUT = ("period", "bucket")
_SCHEMA = "user_id string, timestamp long, x double, y double, z double, period long, bucket int"


def account(user: str | Column = "user_id") -> Column:
    """The account a spelled id names: lower case, no white space around it."""
    return F.lower(F.regexp_replace(user, r"^\s+|\s+$", ""))


def milliseconds(timestamp: str | Column = "timestamp") -> Column:
    """A time in ms; ten-digit values are in seconds."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.when(timestamp.between(1_000_000_000, 9_999_999_999), timestamp * 1000).otherwise(timestamp)


def keyed_samples(arrivals: DataFrame) -> DataFrame:
    """One row per account and time among the valid ``arrivals``: the whole
    reading that is greatest by x, then y, then z."""
    reading = F.max(F.struct("x", "y", "z")).alias("reading")
    keyed = arrivals.where(axes_valid()).groupBy(account().alias("user_id"), milliseconds().alias("timestamp")).agg(reading)
    return keyed.select("user_id", "timestamp", "reading.x", "reading.y", "reading.z")


def _bucket(user: Column) -> Column:
    return F.pmod(F.crc32(user.cast("binary")), F.lit(BUCKETS)).cast("int")


def _placed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"period": F.floor(F.col("timestamp") / PERIOD_MS).cast("long"), "bucket": _bucket(F.col("user_id"))})


def _write(rows: DataFrame, path: str, mode: str) -> None:
    order = [*LAYOUT, "user_id", "timestamp"]
    laid_out = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    laid_out.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*LAYOUT).parquet(path)


def create_sample_table(arrivals: DataFrame, path: str) -> None:
    """Writes ``arrivals`` as a new keyed table at ``path``."""
    _write(_placed(keyed_samples(arrivals)), path, "errorifexists")


def merge_arrivals(arrivals: DataFrame, path: str) -> str:
    """Merges later ``arrivals`` into the table at ``path``; one merge at a time.
    Whoever reads the table reads it anew afterwards, since files are replaced.

    The new content of the touched parts is first written in full to a folder of
    its own, whose path is returned.  If the job dies while parts are being
    replaced, merging the rows of that folder completes it.
    """
    spark, run = arrivals.sparkSession, run_folder(arrivals.sparkSession, "merge_arrivals")
    new = stored(_placed(keyed_samples(arrivals)), f"{run}/arrivals")
    touched = new.select(*LAYOUT).distinct()
    periods = [r[0] for r in touched.select("period").distinct().collect()]  # one number for 30 days of samples
    held = spark.read.schema(_SCHEMA).parquet(path).where(F.col("period").isin(periods)).join(touched, list(LAYOUT), "left_semi")
    merged = stored(_placed(keyed_samples(held.unionByName(new))), f"{run}/merged")
    _write(merged, path, "overwrite")
    return f"{run}/merged"


def read_sample_table(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the keyed table."""
    return spark.read.schema(_SCHEMA).parquet(path).drop(*LAYOUT)


def newest_of_account(spark: SparkSession, path: str, user: str, n: int = LATEST_N) -> DataFrame:
    """The newest ``n`` samples of one account, however its id is spelled;
    reads only the files of the account's hash."""
    spelled = spark.range(1).select(account(F.lit(user)).alias("user"), _bucket(account(F.lit(user))).alias("bucket")).first()
    rows = spark.read.schema(_SCHEMA).parquet(path).where(F.col("bucket") == spelled["bucket"])
    return latest_samples_for_user(rows, spelled["user"], n)
