"""Preparing text corpora for training language models: cleaning, deduplication, scans, search,
extraction, mixing and packing. Each module holds one operator over DataFrames and the job that
runs it on a folder of tables."""
