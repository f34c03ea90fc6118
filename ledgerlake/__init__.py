"""ledgerlake: Spark jobs for quarterly financial-statement filings.

The package turns delivered filing data (raw tab-separated archive lines, JSON
chunk files, typed number/presentation/submission/taxonomy tables) into
row-level statement facts, aggregated statement marts, share-of-total metrics,
data-quality reports and exploration results. Everything is expressed as
DataFrame transformations so Spark can plan, partition and scale the work.

Layout:
  functions/  column expressions (period labels, lenient casts, JSON, URLs)
  operators/  DataFrame -> DataFrame building blocks (staging, facts, marts,
              quality checks, statistics, exploration)
  sources/    readers and sinks (raw archive lines, typed loads, JSON files,
              index pages, object-store listings, CSV export)
  plans/      end-to-end jobs taking (spark, data_dir) that read the tables,
              compose operators, write their outputs and return a DataFrame
  streaming/  incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
