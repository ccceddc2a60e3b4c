"""Structured Streaming jobs: plan landing, daily load, alerts, sessions, gating, intake."""
