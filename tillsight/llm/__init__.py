"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (or conversations):
finding personal data, chat formatting, byte-level BPE, sequence packing,
quality scores, exact, near and line de-duplication, fingerprints,
language-model scores, hard negatives, web archives and token alignment.  ``jobs`` applies them to the tables of a folder.
"""
