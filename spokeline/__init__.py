"""Spark-native retail data work: from delivered workbooks and shop pages to predictions.

The package is a set of plain functions from DataFrames to DataFrames, grouped as

- ``functions``: column expressions (safe casts, codes, ages, text rendering);
- ``operators``: table-level building blocks (first row per key, upsert,
  insert-if-absent, one-hot maps, splits, metrics, forest model, HTML tiles);
- ``sources``: storage (a versioned Parquet table store, workbook and JDBC readers);
- ``plans``: the retail jobs composed from the above (warehouse loads, features,
  training, scoring, catalogue extraction, data-quality reports);
- ``streaming``: the same loads run continuously with Structured Streaming.

``spokeline.jobs`` exposes every job as a callable of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
