"""Readers and writers: input tables, question files, collections, results and stages."""
