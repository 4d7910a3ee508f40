"""courtline: a Spark-native bronze / silver / gold pipeline for basketball feeds.

Landed CSV deliveries of games, players, team seasons and regions are ingested
incrementally into append-only bronze tables, typed into silver tables (with a
record of every value that failed its type), and published as gold dimensions:
keyed upserts, type 2 histories and a plain Parquet export.  On top of those
layers sit profiling, data-quality and game-analytics jobs.

Everything is expressed with the DataFrame, SQL and Structured Streaming APIs so
that Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
