"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes a streaming DataFrame of raw lines. Its checkpoint is stored in the target table's
folder, so the two stay together and a restarted job resumes where it stopped. No job uses a
watermark, because data can arrive weeks late and must not be dropped. Results are independent of
batch boundaries, arrival order, retries and restarts.
"""
