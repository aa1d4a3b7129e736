"""Relational operators of the pipeline: staging, enrichment, marts, reports and checks."""
