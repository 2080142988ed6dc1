"""The 24 models of the sales star schema, each implemented as a DataFrame transformation.

The sources enforce no constraints and the models do no data cleaning: duplicate rows fan out in
joins and null keys never match. Use ``tallyhouse.quality`` to detect such rows.
"""
