"""Column expressions (keys, times, message formats, Avro encoding) and the pure
sequential alert rules of the stateful stream operators."""
