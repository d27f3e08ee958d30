"""Operations that turn a raw text corpus into language-model training data.

Each module holds one operation with a general interface on DataFrames, followed by the job that
applies it to a snapshot folder (``<folder>/documents.parquet`` and its neighbours).
"""
