"""Clients for external services (vector stores, chat and embedding models), with offline implementations."""
