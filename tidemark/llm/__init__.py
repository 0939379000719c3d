"""Preparing text corpora for language-model training: deduplication, decontamination,
filters, redaction and token output. Nothing else in the library imports this subpackage."""
