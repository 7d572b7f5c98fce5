"""Structured Streaming jobs: ingest, running word counts, scoring and monthly prices.

Every job writes through a checkpoint in the shared folder, so a stopped or
failed query restarts where it left off: sources are replayed from the
offset log, state (seen keys, counts) is restored, and file or
overwrite-per-batch sinks make each batch's output exactly-once.
"""
