"""tallyspark: panel analytics on Spark.

Counts recorded per entity and period (accidents per district and year), with
entities grouped in a hierarchy (district -> state -> region -> nation).  The
package cleans wide published tables and report feeds, rolls them up, ranks,
finds outliers and correlations, fits linear, cubic and random-forest trends,
forecasts from them and runs Shapiro-Wilk, t, z and chi-square tests -- for one
series or for every series of a table in a single Spark job.

Layout:
  sources/    readers for the wide grid, the report feed, the registry
  functions/  column expressions: number rule, name normalisation,
              distribution tails, display formatting
  operators/  DataFrame -> DataFrame building blocks
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  the report feed read as a stream
"""

__version__ = "0.1.0"
