"""Structured Streaming variants of the build: position rows as holdings
arrive, team strings as relations arrive, and team-string updates applied
to a stored position table."""
