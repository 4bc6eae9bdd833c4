"""Runnable jobs: each takes a session and the folder holding the shop's tables.

A job reads the tables it needs with their declared schemas, runs one
operator, performs the writes the job is responsible for (JSON reports, new
table versions, rejected rows) under a fresh folder of the shared work area,
and returns the result as a DataFrame.
"""
