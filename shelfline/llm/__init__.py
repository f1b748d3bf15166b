"""Training-data operators over a table of documents (``doc_id, text, ...``).

Each module holds one operator as DataFrame -> DataFrame functions; ``queries`` applies them to the
tables of a folder. Unless an operator says otherwise, a null text counts as an empty one, other
columns are ignored, and repeated rows are each handled on their own.
"""
