"""Jobs: each reads the landed tables from a folder and returns a DataFrame.

Job functions take ``(spark, base_dir, **parameters)``.  The transforms
they are built from take and return DataFrames, so they also run on a
materialised reports table or inside a streaming ``foreachBatch``.
"""
