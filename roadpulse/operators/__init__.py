"""DataFrame-to-DataFrame operators of the congestion model.

Each operator works on batch and streaming DataFrames alike unless its
docstring says otherwise.
"""
