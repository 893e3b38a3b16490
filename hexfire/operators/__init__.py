"""Distributed building blocks: polygon fill, spatial join, gold logic, components, segments."""
