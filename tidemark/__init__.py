"""tidemark: incremental, insert-only ingestion of a message log into versioned tables on Spark.

Subpackages: ``sources`` (log, Kafka, registry, input tables), ``functions`` (framing,
Avro codec, path-safe keys), ``operators`` (decode, encode, offsets, merge steps,
ordered measures, size-checked joins), ``sinks`` (versioned table, JDBC), ``plans``
(named jobs and the ingestion run) and ``streaming`` (the streaming ingest).
"""

__version__ = "0.1.0"
