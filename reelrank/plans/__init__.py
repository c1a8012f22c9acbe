"""End-to-end jobs: each reads stored tables from a folder and returns its result.

Every job is a function ``(spark, folder)``; jobs that maintain stored tables write them
under the session's checkpoint root and return the stored result.
"""
