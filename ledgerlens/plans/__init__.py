"""Runnable jobs: one function per query taking (spark, data_dir), and the batch jobs."""
