"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes all available data, stops, and returns its cumulative result. When rerun with the same
``output_dir``, it resumes from its checkpoint, including after a crash.

Data can arrive months late and duplicates can appear at any time, so no stream uses a watermark. The monitors
retain every key they have seen in Spark's on-disk state store, where each batch accesses only its own keys.
"""
