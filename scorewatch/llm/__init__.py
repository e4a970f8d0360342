"""Preparation of language-model training text: filters, deduplication, tokenising, packing.

Every operator takes a DataFrame and column names, reads only the columns it needs, and works on
whole texts.  :mod:`.queries` applies them to a folder of corpus tables.
"""
