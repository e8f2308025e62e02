"""Named jobs: each reads the raw tables from a folder and returns a DataFrame.

Functions taking DataFrames hold the logic; the ``(spark, base_dir)`` wrappers
only choose inputs, so the same logic serves batch runs, backfills and the
``foreachBatch`` bodies of the streaming jobs.
"""
