"""Generic DataFrame operators: keys, merges, joins, reshaping and quality rules.

They take column names as parameters and know nothing of football; the
table builders in ``leaguehouse.plans`` hold the domain.
"""
