"""Reusable DataFrame operators.

* ``balances``     capped running balances (the storage cap applied after every change)
* ``scans``        chunked prefix scans that stay parallel inside one hot tenant
* ``ids``          dense new ids after the current maximum
* ``constraints``  table checks returning one row per violation
* ``tables``       appending and writing result tables
"""
