"""Jobs and queries over a folder of landed tables.

Each public function takes ``(spark, folder)`` and returns a DataFrame (or runs a
job that writes tables). They compose the operators into whole plans.
"""
