"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:
extraction, deduplication (lines, passages, near copies), decontamination,
quality and language labels, token counts and source mixing.
``coachlytics.llm.jobs`` runs them over a folder of tables.
"""
