"""Preparing text for training language models: filters, de-duplication,
scoring, chat formatting, packing and sharding of large corpora."""
