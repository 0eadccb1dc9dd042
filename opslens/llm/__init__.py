"""Training-data operators: integrity, formatting, scanning, mixing, search, deduplication, quality, packing.

Each module holds one operator over DataFrames; ``jobs`` applies them to the corpus tables.
"""
