"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors:
quality rules, a quality model, line and document deduplication, vector
deduplication, licence scans, source mixing, packing, byte-pair encoding,
compressed token files, an archive reader, spelling variants and a manifest that
proves documents unchanged. Nothing else in ``pressline`` depends on this package.
"""
