"""Column expressions.

Most are written as SQL strings, which Spark parses in one call. Building the same expressions with
Column operators would add noticeably to the startup time of every job.
"""
