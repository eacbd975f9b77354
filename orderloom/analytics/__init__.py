"""Trend, delivery, customer and employee analytics that supplement the dashboard."""
