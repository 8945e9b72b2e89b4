"""Operators that prepare text corpora for language-model training: quality and toxicity
scores, exact, near and passage duplicates, tokenisation, packing, page text, vector
search and language-model scores. Each module holds one operator; ``queries`` binds them
to a folder of tables."""
