"""The jobs, one package per subject.

In each package, ``jobs`` holds the entry points that write results, ``queries`` the named queries over a
folder of tables, and ``sql`` a plain statement of each result that the tests compare with. The other
modules turn DataFrames into DataFrames.
"""
