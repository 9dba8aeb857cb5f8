"""Update results incrementally from incoming files with Structured Streaming.

Claims can arrive months or years late and must still be counted, so no watermark could safely evict state. State is
therefore stored in partitioned tables, and each micro-batch reads only the partitions it affects.
"""
