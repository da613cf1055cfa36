"""cadenza: a Spark-native music-catalogue analytics engine.

The package turns crawled artist, album, track and audio-feature documents into
bronze, silver and gold tables, a denormalised search table and a feature
matrix, and answers search, recommendation, profiling, data-quality and ingest
questions over them. Every operator is a function from DataFrames to
DataFrames; the caller owns the SparkSession and the storage paths.
"""

__all__ = ["schemas"]
