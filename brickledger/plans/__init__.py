"""Reports and checks that return a DataFrame without publishing any output.

Functions that take DataFrames implement the logic. Those that take ``(spark, data_dir)`` apply it
to the tables in a data directory (see ``brickledger.sources.datasets``).
"""
