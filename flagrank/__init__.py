"""flagrank: multiclass prediction over wide tables of yes/no indicators, on Spark.

The package profiles case tables whose columns are 0/1 indicators (for example
symptoms recorded per case), splits them reproducibly, trains MLlib random
forest, decision tree and logistic regression pipelines, evaluates them with
confusion matrices and support-weighted metrics, and turns tables or streams of
requests into ranked top-k predictions annotated from a lookup catalogue.

Layout:

- ``sources``: table readers with fixed schemas, CSV/Parquet round trips, model
  persistence.
- ``functions``: column expressions (quoting, display names, formatting,
  whitespace-normalised keys, top-k over probability arrays).
- ``operators``: DataFrame-to-DataFrame building blocks (profiling, validation,
  splitting, label indexing, evaluation, ranking, request handling, models).
- ``plans``: end-to-end jobs that read a folder of tables and return a result
  DataFrame; each is a callable of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs over request streams.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
