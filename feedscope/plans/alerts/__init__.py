"""Monitoring jobs for the 15-minute metrics: polling, backtesting and alert rule tuning."""
