"""DataFrame-to-DataFrame transformations.

Most are lazy and only build a query plan. Those that reuse an expensive or sampled result first
materialize it in the shared scratch directory, so calling them triggers Spark jobs.
"""
