"""feedhouse: file-feed ingestion and partner reporting on Apache Spark.

The package tracks delivered files in a ledger, reads them against declared
schemas, quarantines rows that break quality rules and loads the rest into a
target table by append, replace or upsert with audit columns.  On top of
those tables it runs period reports, stores one snapshot per period, exports
partner files and applies approved corrections.

Everything is expressed with the DataFrame, Spark SQL and Structured
Streaming APIs so that Catalyst plans the work and it scales with the data.
"""

__version__ = "0.1.0"
