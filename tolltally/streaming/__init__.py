"""Structured Streaming jobs built on the batch operators.

Each job reads a stream, and in ``foreachBatch`` runs the same DataFrame
operators as the batch jobs. Writes are stamped with a load id (query id and
batch id) and each load writes its own folders with overwrite, so a
replayed batch rewrites exactly what it wrote before. Readers resolve the
loads into the current state: lowest seq per call or text, latest document
per cache key, exact sums per rollup key.
"""
