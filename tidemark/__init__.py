"""tidemark: time-series preparation, profiling, anomaly scoring and embedding
analysis expressed as Spark DataFrame jobs.

Layout
------
sources/    readers for raw inputs (bar files, KPI points, meter text, ...)
            and writers for the tables the jobs produce
functions/  column expressions (calendar fields, parsing, text tidying)
operators/  DataFrame -> DataFrame building blocks (resampling, windows,
            panels, scaling, anomaly rules, pooling, probes, models)
plans/      the jobs: each reads tables under a root folder and returns the
            result DataFrame of one task
streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
