"""Structured Streaming jobs over incoming transaction lines.

No job sets a watermark, because a line counts towards its allotment month however late it arrives. Small state
(per shop) may be kept in Spark's state store. State that grows with the history (per line, per card and
month) would never be evicted from it, so it is stored in Parquet alongside the output.
"""
