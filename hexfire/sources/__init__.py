"""Inputs: raw tables, monthly fire CSV files, zipped shapefiles and file fetching."""
