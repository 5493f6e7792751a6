"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Every operator takes a table of documents with an integer ``doc_id`` and a string ``text``, and processes whole texts.
"""
