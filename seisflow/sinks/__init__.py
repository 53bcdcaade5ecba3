"""Sinks: the stored event table, the alert outbox and the per-load log."""
