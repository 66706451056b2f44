"""Named queries over a folder of input tables, by topic.

Each is a function of a session and that folder, and runs the library with its standard settings. Queries that
run a job give it a scratch folder; to keep the outputs, call the job itself or use the command line. Where SQL can
state a query's result, a DuckDB statement of the same name lies beside it, and the tests compare the two.
"""
