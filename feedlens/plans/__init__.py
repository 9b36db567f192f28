"""Batch jobs that validate their sources, run operators and write the results.

Jobs take their dates as arguments and never derive them from the system clock. All jobs are
idempotent: rerunning with the same arguments leaves the same outputs as a single run.
"""
