"""Readers and writers: raw tables and text, named tables, calibrations, the alert log, models, run logs."""
