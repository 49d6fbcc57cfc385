"""snapwide: build wide, denormalised client-position snapshots on Spark.

The package is a small library of DataFrame -> DataFrame operators
(``operators``, ``functions``), source and sink helpers (``sources``), the
jobs that compose them into the daily client-position build (``plans``) and
Structured Streaming variants of those jobs (``streaming``).
"""

__version__ = "0.1.0"
