"""intakeflow: emergency-department intake, triage and X-ray data jobs on Apache Spark.

Subpackages:
    presets    clinical schemas, rule tables and label sets
    functions  column expressions (cells, hashes, decisions) and pixel helpers
    sources    table, stream and web-payload readers
    operators  DataFrame -> DataFrame building blocks
    plans      the queries and jobs, each taking (spark, folder)
    streaming  Structured Streaming jobs (alerts, reject rate, online intake)
"""

__version__ = "0.1.0"
