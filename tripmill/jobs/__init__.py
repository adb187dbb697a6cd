"""Batch jobs that read deliveries and maintain output tables."""
