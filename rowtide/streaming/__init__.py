"""Structured Streaming jobs that apply a feed to tables exactly once, including late-arriving data.

No job uses a watermark, because late changes must never be dropped. State needed across
micro-batches is stored in the output table and committed atomically with its rows.
"""
