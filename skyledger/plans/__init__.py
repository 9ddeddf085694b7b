"""Ready-made queries: functions of a session and a folder of input tables.

Queries that store something do so in a new warehouse in the cluster's shared folder and
never write to their input. Beside each module, ``<module>_sql`` states the same results in
plain DuckDB SQL; the tests hold the two against each other.
"""
