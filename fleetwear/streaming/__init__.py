"""Structured Streaming jobs: scoring requests as they arrive and live service and alert metrics."""
