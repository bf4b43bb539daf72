"""Job entry points for the CLI and for schedulers.

Each takes a SparkSession and scalar arguments. `data` is always the input table directory, and
`topic` is either `kafka://HOST:PORT/NAME` or a directory. Tables are created on first write.
"""
