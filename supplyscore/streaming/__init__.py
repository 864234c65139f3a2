"""Structured Streaming jobs: scores, daily figures, band alerts, evidence
index and feed loads maintained as new files arrive."""
