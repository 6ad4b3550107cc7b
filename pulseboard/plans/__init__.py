"""The analyses: each is a DataFrame-in, DataFrame-out function, plus a runner over a folder of tables that
applies the standard parameters. Reference SQL (DuckDB dialect, over views named like the tables) sits
beside the code it checks."""
