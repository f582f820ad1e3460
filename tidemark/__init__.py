"""Tidemark: warehouse loading, stream shaping, profiling and mining jobs on Spark.

The package is a set of DataFrame-to-DataFrame operators (``tidemark.operators``),
column expression helpers (``tidemark.functions``), readers and writers
(``tidemark.sources``), Structured Streaming jobs (``tidemark.streaming``) and
named end-to-end jobs over a folder of source tables (``tidemark.plans``).
"""

__version__ = "0.1.0"
