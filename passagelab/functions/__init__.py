"""Column expressions over text, vectors, scores and raw payloads."""
