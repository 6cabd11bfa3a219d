"""Structured Streaming jobs: the feed ingest, running aggregates and live scoring.

Every job keeps its progress in a checkpoint folder, so after a stop it resumes
where it left off: no input is counted, appended or scored twice, and none is
skipped. Runs here process everything available and then stop
(``availableNow``); the same queries run continuously with another trigger.
"""
