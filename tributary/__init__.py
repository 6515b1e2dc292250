"""tributary: consolidate many clinic systems' CSV exports into one analytics model on Spark.

Layers:
  sources    -- source registry, column dialects, CSV landing and reading, export tables
  functions  -- column expressions: parsing, hashing, surrogate keys, quality predicates
  operators  -- DataFrame -> DataFrame building blocks (rename, conform, dedup, SCD, ...)
  plans      -- the clinic model: bronze entities, silver star schema, gold marts, reports
  streaming  -- incremental, restart-safe jobs over landed files (Structured Streaming)
  jobs       -- one function per named job, taking (spark, tables_dir)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
