"""Catalogue models, marts, reports and the jobs that run them from stored tables."""
