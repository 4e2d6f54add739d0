"""Text operators for building language-model training data from document tables.

Each module holds one operator; ``queries`` applies them to the tables of a
data root, and ``corpus_pipeline.py`` at the repository top chains them.
"""
