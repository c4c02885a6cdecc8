"""End-to-end jobs that chain operators and persist their output."""
