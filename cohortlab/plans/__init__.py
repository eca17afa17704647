"""The study's composed jobs.

Functions named after a report take ``(spark, folder)``, where ``folder``
holds the raw ``landings``, ``rat_watch`` and ``nights`` tables, and return
a DataFrame. The DataFrame-level builders they compose live beside them.
"""
