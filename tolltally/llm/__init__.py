"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Inputs are tables such as
``documents`` (doc_id, text, ...) or ``pages`` (page_id, url, html); only the
columns an operator names are read, so further columns never clash.
"""
