"""Daily KPI and audience reports, and their notifications."""
