"""Reusable DataFrame operators: activity counts, periods, change history."""
