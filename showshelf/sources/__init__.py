"""Readers and writers: input tables, the CSV title list, the landing zone and stored tables."""
