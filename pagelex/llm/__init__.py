"""Operators that prepare text corpora for training language models.

Each module holds one operator with an interface of its own;
``pagelex.llm.plans`` applies them to a folder of tables.
"""
