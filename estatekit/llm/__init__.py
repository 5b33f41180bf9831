"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator with its own general interface, and a thin
``*_job(spark, folder)`` form that applies it to a folder's ``documents``
table. All operators read documents as (doc_id, text, ...) rows; further
columns are ignored unless an operator names them.
"""
