"""Curated summaries of the readings: sessions, daily totals, steps and sensor faults."""
