"""Read-only analyses of corpora, stores, judges and past evaluation runs."""
