"""Generic DataFrame operators with no retail-specific logic.

Column arguments are names or Spark SQL expressions. Each operator handles data skew so that a
hot key does not end up in a single task.
"""
