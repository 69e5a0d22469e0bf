"""Structured Streaming jobs that incrementally update tables as trades, archives and bars arrive.

Vendor data can arrive days late and must not be dropped, so there is no watermark. To avoid unbounded state growth,
the jobs keep their state in the partitioned output table, which has one row per key and is read like any other table.
"""
