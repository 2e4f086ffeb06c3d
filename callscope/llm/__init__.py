"""Operators that turn raw documents into training data: fingerprints,
near-duplicate and repeat removal, quality and language models, vector
search, host trust, tokenization and packing.  ``jobs`` runs each of them
over the tables of a corpus folder."""
