"""sentiflow: word use in sentiment-labelled text, as Spark DataFrame jobs.

Sub-packages:

- ``functions``: column expressions (trimming, labels, tokens, rendering).
- ``sources``: readers and writers for tables, line files and count files.
- ``operators``: ``DataFrame -> DataFrame`` steps that compose with ``transform``.
- ``plans``: whole jobs over a folder of tables, returning result DataFrames.
- ``streaming``: Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
