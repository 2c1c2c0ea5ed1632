"""Reporting tables and dashboard metrics."""
