"""End-to-end jobs that write: merging requests, appending to summaries, landing plans."""
