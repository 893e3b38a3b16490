"""Queries over the raw tables: fire reports, grid jobs, gold jobs, spatial checks, loads."""
