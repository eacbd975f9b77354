"""Batch jobs that build and refresh the mart."""
