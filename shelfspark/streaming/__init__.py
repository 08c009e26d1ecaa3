"""Structured Streaming jobs over incoming files.

No job sets a watermark: late data is always counted, so results don't depend on arrival order,
micro-batch boundaries or restarts. Each job is returned as a configured stream writer, which the
caller can run once with ``run_available_now`` or start with a custom trigger.
"""
