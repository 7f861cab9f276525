"""bizlens: Spark jobs for local-business review data.

The package loads raw business, user, review, tip, photo and check-in
records (nested JSON lines or Parquet copies of them) into typed tables,
keeps those tables current from a landing feed, validates them, and runs
reports and analyses over them. Every job is a DataFrame plan that Spark
partitions and shuffles; the caller owns the SparkSession.

Layout:
    sources/    reading raw tables, JSON lines, landing folders; catalog tables
    functions/  column expressions (dates, hours, attributes, categories, text)
    operators/  reusable DataFrame operators (conform, dedupe, top-k, joins)
    plans/      the jobs themselves, one module per subject
    streaming/  Structured Streaming jobs
    ml/         model-training jobs (Spark ML)
"""

__version__ = "0.1.0"
