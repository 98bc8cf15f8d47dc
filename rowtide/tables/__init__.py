"""Tables stored as directories of plain Parquet, written by Spark and published by a small commit record.

Data is never overwritten or deleted: each write goes to new directories, and a single commit record then
lists the directories that make up the table. A failed job leaves the last committed snapshot readable.
"""
