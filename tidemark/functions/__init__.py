"""Column expressions and per-value helpers: message framing, the Avro codec, path-safe keys."""
