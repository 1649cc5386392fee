"""Incremental, late-arrival and streaming refresh of the stored marts."""
