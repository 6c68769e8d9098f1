"""Preparation of text for language-model training: filtering, deduplication, masking, mixing, packing, output.

Each module holds one operator. An operator takes DataFrames and parameters and
returns a DataFrame; beside it stands a ready-made job of ``(spark, sf_dir)``
that applies it with production parameters to a whole table of a folder.
"""
