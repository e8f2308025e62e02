"""Streaming forms of the jobs: Structured Streaming sources feeding
``foreachBatch`` bodies that reuse the batch operators."""
