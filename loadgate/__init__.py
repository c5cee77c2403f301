"""loadgate: metadata-driven ingestion and data quality on Apache Spark.

The package shapes exported documents to a data dictionary, stamps lineage,
fingerprints and de-duplicates rows into an append-only bronze history,
validates tables against declarative quality rules, splits good rows from
quarantined ones, merges tables by key and keeps an audit trail of every job
and task. Every operator is a DataFrame-to-DataFrame function; only the modules
in ``loadgate.sources`` touch storage.
"""

__version__ = "0.1.0"
