"""Text corpus preparation for language model training.

Covers extraction (``extraction``), filtering (``language``, ``toxicity``, ``licenses``), near-duplicate
removal (``minhash``, ``projections``), search (``search``), and training set construction
(``mixing``, ``packing``, ``shards``). ``queries`` runs each step with its default settings.

The rest of the library does not depend on this package.
"""
