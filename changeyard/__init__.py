"""Normalize, audit and apply change-data files from a landing zone with Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (file scans,
sidecars, the landing zone as tables), ``operators`` (record and state
operators), ``sinks`` (writers), ``plans`` (jobs and queries) and
``streaming`` (Structured Streaming jobs).
"""
