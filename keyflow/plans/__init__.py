"""Batch jobs composed from the operators.

Every job comes in two layers: a DataFrame-to-DataFrame function that holds the logic, and a
function of ``(spark, root)`` that reads the tables of folder ``root`` (``user_clicks``,
``user_regions``, ``topic_records``), runs the job -- writing its output tables where the job
has any -- and returns the result as a DataFrame.
"""
