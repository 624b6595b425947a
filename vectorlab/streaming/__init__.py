"""Structured Streaming jobs that keep parsed, combined and scored tables current
as lines arrive, restartable from their checkpoints."""
