"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents: quality scoring, word-level language
identification, mixing to target weights, secret and licence scans, removal of personal data,
document fingerprints, near-duplicate classes, token files and benchmark decontamination. Others mine
hard negatives from embeddings, filter URLs and find the beginnings that conversations share.
Operators name the columns they read and return only columns of their own, so further columns of
the input, whatever their names, never clash with a result.
"""
