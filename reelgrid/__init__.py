"""reelgrid: a Spark-native batch pipeline and analytics library for a film catalogue.

The catalogue arrives as nine CSV tables (films plus eight tables of facts keyed by film id)
and a small theme-to-group lookup. reelgrid converts them to typed Parquet, loads them into
RAW, STAGED and MAIN layers of a Spark catalog, cleans ambiguous records, maps detailed
themes to one reproducible group per film and publishes summary marts guarded by
data-quality checks. Every step is a DataFrame function, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
