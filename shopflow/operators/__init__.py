"""Operators: functions from DataFrames to DataFrames, lazy and session-free."""
