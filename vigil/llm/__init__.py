"""Corpus preparation for language-model training: filter, deduplicate, mix, pack and shard text."""
