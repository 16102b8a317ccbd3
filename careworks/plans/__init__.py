"""Warehouse layers: staging, history, dimensions, facts, marts, checks, security."""
