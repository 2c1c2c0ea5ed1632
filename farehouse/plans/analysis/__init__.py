"""Demand, route and zone network analysis."""
