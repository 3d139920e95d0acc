"""Operators that prepare text for language-model training: cleaning, near
duplicates, source mixing, packing, chat formatting and code search."""
