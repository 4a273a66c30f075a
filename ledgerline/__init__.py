"""ledgerline: DataFrame jobs for warehouse loading, reporting, history tracking,
feed ingestion and cleaning, and text similarity on Apache Spark.

Every operator is a function from DataFrames to DataFrames built from
``pyspark.sql.functions`` expressions, so Catalyst prunes columns, pushes
filters into the scans and plans the shuffles.  I/O sits at the edges in
``ledgerline.sources``; streaming jobs in ``ledgerline.streaming`` reuse the
batch operators through ``foreachBatch``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
