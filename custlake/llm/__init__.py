"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a string column ``text``; those that work across documents also require an integer
``doc_id``. Null text is treated as empty. Operators that add columns overwrite existing columns of the same name and
preserve all others.
"""
