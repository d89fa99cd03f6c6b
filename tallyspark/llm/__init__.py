"""Operators that prepare text corpora for language-model training: counting, search, language identification,
mixing, packing, deduplication and page extraction. The rest of the library does not depend on them."""
