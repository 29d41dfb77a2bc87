"""Training corpus preparation: filtering, deduplication, decontamination and tokenization.

Documents are rows with an integer `doc_id` and a `text` column. Operators that return documents
preserve all other columns, but overwrite any that share a name with an output column.
"""
