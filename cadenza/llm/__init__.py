"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents (doc_id, text, ...)
or conversations: near and exact duplicates, licences, source mixing, quality
scores, benchmark contamination, repeated passages, chat formatting, personal
data, sharding, Merkle manifests, fill-in-the-middle texts and byte-level BPE
tokens. `corpus` holds the same operators as jobs over a folder of
tables.
"""
