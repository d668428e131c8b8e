"""Training-data operators: filtering, near-duplicate removal, mixing, tokenising, scoring, search.

Each module holds one operator with a DataFrame interface; ``queries`` binds the operators to the
tables ``documents``, ``pages`` and ``embeddings`` of a folder.
"""
