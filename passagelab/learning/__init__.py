"""Models fitted on the data: IVF cells, product quantisation, PCA, word embeddings and relevance."""
