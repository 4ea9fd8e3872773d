"""Text preprocessing for language model training: filtering, deduplication and tokenisation.

Operators take a DataFrame of documents with a string column `text` and, where documented, an
integer `doc_id`. Other columns may have any name. Output columns overwrite input columns of the
same name, as with `withColumn`.
"""
