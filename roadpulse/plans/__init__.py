"""Runnable jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the tables and returns
its result as a DataFrame.  Jobs that write tables put them in a fresh folder
under the session's shared checkpoint folder.
"""
