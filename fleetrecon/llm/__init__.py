"""Preparing text for training language models: quality, deduplication, mixing, packing.

Each module holds one operator with its own general interface; :mod:`fleetrecon.llm.queries`
applies them to the tables ``documents``, ``labels`` and ``embeddings``.
"""
