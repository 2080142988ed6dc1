"""Incremental loads and audits for tables that persist between runs.

Functions prefixed with ``replay`` simulate the weekly schedule by running a load once for the
initial extract and once after each change load.
"""
