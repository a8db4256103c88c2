"""End-to-end jobs that combine operators, models and storage with validation and reporting."""
