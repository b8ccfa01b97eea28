"""Runnable reports: each reads the tables under a folder and returns one lazy DataFrame.

Functions named ``*_report`` take ``(spark, tables_root)``; the ``run_*`` jobs
also write their result to an output folder and print it.
"""
