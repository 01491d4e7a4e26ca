"""Corpus preparation for language-model training: one module per operator.

Operators take and return DataFrames.  Each module also has the ready-made job
over the corpus tables, a function of ``(spark, base)``.
"""
