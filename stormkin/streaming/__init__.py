"""Structured Streaming jobs that incrementally update stored tables.

All jobs accept arbitrarily late records, so none uses a watermark. State keyed by airport or
airport pair lives in Spark's state store. State that grows over time lives in the stored tables,
where each micro-batch rewrites only the affected shards.
"""
