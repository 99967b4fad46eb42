"""DataFrame operators. Each takes and returns DataFrames and composes with
``DataFrame.transform``; none creates a session or collects data rows."""
