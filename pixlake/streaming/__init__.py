"""Structured Streaming jobs: incremental ingest of newly arrived files and running file statistics.

Every job reads a stream of file listings (a drop folder scanned with the
``binaryFile`` source, or a folder of listing Parquet files), keeps its
progress in a checkpoint folder and runs with ``trigger(availableNow=True)``:
it processes what has arrived, stops, and on the next start picks up only
files it has not seen.
"""
