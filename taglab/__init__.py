"""taglab: profile, clean, topic-label and classify tagged music tracks on Spark.

The package is a set of DataFrame functions (``functions``, ``operators``),
table sources and sinks (``sources``), batch jobs over the track tables
(``plans``) and streaming jobs for landing song files (``streaming``).
"""

__version__ = "0.1.0"
