"""Structured Streaming jobs: ingest scores and keep profile, vote and label
state current as rows and extract files arrive, in any order."""
