"""Structured Streaming jobs: sources, sinks and the page-event and pond pipelines.

Every query writes a checkpoint, so a stopped job restarts where it left off
without losing or repeating a micro-batch.  ``run_available`` drives a query over
everything its source holds and stops it, which is how the jobs run as scheduled
batch-like runs (``trigger(availableNow=True)``).
"""
