"""Preparing text corpora for language-model training: filters, near-duplicate
and repeat removal, benchmark decontamination, packing and token files.

Nothing else in the library imports this subpackage."""
