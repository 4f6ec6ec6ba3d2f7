"""Text preprocessing for language model training: filtering, deduplication, classifiers, token files and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. See README.md in
this directory for details.
"""
