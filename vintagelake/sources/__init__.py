"""Readers and writers for source data from the publisher and the population API."""
