"""Tests for the training-data operators."""
