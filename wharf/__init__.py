"""wharf: warehouse-style data work on Spark.

Loading and validating staged files, relational and semi-structured queries,
merges, change capture and as-of history, incrementally refreshed tables,
role-based masking and row filtering, profiling, usage and cost analytics and
audience segmentation, all expressed as DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
