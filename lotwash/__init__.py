"""lotwash: turning dealers' messy used-car listing feeds into checked, typed,
analysis-ready tables with Spark.

Subpackages:
  functions  column expressions (parsers, CSV splitting, derived values, keyed draws)
  operators  DataFrame operators (row filters, quality checks, aggregates, dirty-data)
  sources    reading tables, CSV files and dropped-file lines; writing outputs
  plans      whole jobs composed from operators (typing, curation, load, skew study)
  streaming  the same jobs over data that keeps arriving
  jobs       the packaged jobs over a folder of input tables
"""
