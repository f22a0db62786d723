"""Structured Streaming jobs: live scoring, latest state, ticks, alerts and telemetry.

All jobs take a source path, output folders and a checkpoint folder; they are restartable from
the checkpoint, and their sinks are idempotent per micro-batch.
"""
