"""Reference SQL, in DuckDB's dialect, stating what each query returns.

Each file is named for the query it states and reads the tables as views
under their own names.  Tests run the SQL and the Spark job over the same
tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources

# Streaming queries whose rows, once their stream is drained, are exactly
# those of a batch query; the batch query's SQL states them too.
DRAINED_STREAMS = {
}


def names() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Reference SQL of every query that has one, drained streams included."""
    out = {name: load(name) for name in names()}
    out.update({name: load(batch) for name, batch in DRAINED_STREAMS.items()})
    return out
