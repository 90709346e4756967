"""Small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.session import run_folder
from motionlens.sources.tables import stored

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores put in front until no column of
    ``df`` has it, so added columns never clash with the caller's."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def kept_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder in the session's shared folder and
    read back, so later passes and lost executors re-read it.  Executors drop
    the shuffle files behind it once it stands."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return stored(df, f"{run_folder(df.sparkSession, name)}/rows")
    finally:
        conf.set(_FREE_SHUFFLES, before)


def n_words(text: str | Column) -> Column:
    """Number of words in a text, 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def record_key(doc_id: str | Column = "doc_id", text: str | Column = "text") -> Column:
    """A stable 64-bit key of a record: its id, or the hash of its text where
    the id is NULL, so that rows without an id do not share one key."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    text = F.col(text) if isinstance(text, str) else text
    return F.when(doc_id.isNotNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(F.lit("no id"), text))


def uniform(*keys: Column) -> Column:
    """A number strictly between 0 and 1 that the keys' hash decides."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12).cast("double") + 0.5) / float(1 << 52)
