"""Reports and models.

DataFrame parameters are named after their input: current silver observations, bronze or unvalidated
rows across all versions, or the silver lookup, series and population tables.
"""
