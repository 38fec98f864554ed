"""Preparing text corpora for language-model training.

Cleaning, de-duplicating, scanning, tokenising and packing documents, plus
main-text extraction from web pages and nearest-neighbour search. Nothing
else in the library imports this subpackage.
"""
