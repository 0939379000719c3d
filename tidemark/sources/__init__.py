"""Inputs: the message log (Parquet or Kafka), the schema registry and input tables."""
