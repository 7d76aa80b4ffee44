"""pagelex: wiki dumps to search and copy-detection tables, on Spark.

Subpackages: ``functions`` (column expressions for text), ``sources``
(dump reader, stored tables), ``operators`` (DataFrame to DataFrame
steps), ``plans`` (jobs and queries over folders of tables) and
``streaming`` (Structured Streaming jobs).
"""
