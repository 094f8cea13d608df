"""Column expressions that use only Spark built-in functions, avoiding Python UDFs.

None of them depends on the session's time zone or ANSI mode.
"""
