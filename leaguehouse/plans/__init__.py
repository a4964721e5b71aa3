"""Table builders and the jobs composed from them: raw logs, conformed
tables, the star schema, quality gates, reports and the warehouse run."""
