"""leaguehouse: a football league warehouse built on Spark DataFrames.

It lands raw match-API responses, player valuation exports and stadium list
pages into append-only raw logs, conforms them into keyed silver tables,
publishes a star schema, and gates each layer with data-quality rules.
"""

from leaguehouse.session import configure, work_dir

__all__ = ["configure", "work_dir"]
