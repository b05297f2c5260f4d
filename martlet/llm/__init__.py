"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; `queries` applies them
to a folder of corpus tables with production parameters.
"""
