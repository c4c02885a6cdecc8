"""DataFrame transformations for chunking, embedding, search and evaluation."""
