"""Training-data operations on documents, conversations, pages and embeddings.

One module per operation; ``jobs`` applies each of them to its table.
"""
