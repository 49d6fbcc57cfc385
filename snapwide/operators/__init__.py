"""Reusable DataFrame -> DataFrame operators.

They take column names as arguments and know nothing of the brokerage
schema; the jobs in :mod:`snapwide.plans` compose them.
"""
