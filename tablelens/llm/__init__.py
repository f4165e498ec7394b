"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator that works on any DataFrame with the columns
it names; :mod:`tablelens.llm.queries` applies them to a folder of tables.
"""
