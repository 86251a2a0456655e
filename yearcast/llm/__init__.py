"""Operators that prepare language-model training data on Spark.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to the ``documents``, ``embeddings``, ``conversations`` and
``labels`` tables of a folder with production parameters.
"""
