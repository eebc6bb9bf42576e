"""Preparation of text corpora for language-model training.

Language identification, URL filtering, duplicate removal, licence scans,
benchmark decontamination, quality rules, language-model scores, sharding and
sequence packing over tables of documents and pages.
"""
