"""Plant jobs: read the raw tables of a data set and compose the operators.

Each public ``*_job(spark, root)`` function reads the tables under ``root`` and
returns a lazy DataFrame; ``bondline.plans.run`` chains the staged flow.
"""
