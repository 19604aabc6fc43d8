"""End-to-end jobs that combine operators and models and write the output tables."""
