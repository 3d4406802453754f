"""Text-corpus operators: chat formatting, packing, fingerprints, near-duplicate
removal, token counts, language identification, URL filters, secret scans,
benchmark decontamination and licence scans.

Each module holds one operator that takes and returns DataFrames; ``jobs`` runs
them over a folder of Parquet tables.
"""
