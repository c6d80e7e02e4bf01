"""Business KPI reports over the star schema.

Each report takes a ``source``. For a lake, it reads the stored fact tables; for a staging
directory, it computes only the part of the star schema it needs. Both give the same result.
"""
