"""Preparing text corpora for language-model training.

Each module holds one operator over a documents table (or a conversations
table); ``queries`` applies them to a folder of tables.
"""
