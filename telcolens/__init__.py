"""telcolens: Spark jobs for mobile-operator subscriber, porting, VoLTE and signalling analytics.

Subpackages:
  functions  column expressions (segment rules, decoders, rounding)
  sources    parsers that turn landing line tables into typed rows
  operators  DataFrame -> DataFrame analytics
  plans      runnable jobs: one function per report taking (spark, data folder), plus the write-side jobs
  streaming  continuous ingest with Structured Streaming
"""

__version__ = "0.1.0"
