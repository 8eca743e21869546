"""Column-expression helpers: strict JSON, UTF-8 decoding, UTC buckets."""
