"""Readers for event logs and settings, and idempotent table writers."""
