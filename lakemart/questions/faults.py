"""Distinguish SQL statement errors from storage and cluster failures."""

from collections.abc import Iterator
from typing import Any

# SQLSTATE classes for statement errors: unsupported feature, cardinality violation, data exception,
# syntax or name resolution error, program limit exceeded, and user-raised error.
_STATEMENT_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54", "P0")
# Excluded from the classes above: path not found and path already exists.
_PATH_SQLSTATES = ("42K03", "42K04")
# Analysis and data errors that Spark raises without a SQLSTATE.
_STATEMENT_EXCEPTION_CLASSES = (
    "AnalysisException",
    "ArithmeticException",
    "DateTimeException",
    "NumberFormatException",
    "PatternSyntaxException",
    "SparkIllegalArgumentException",
    "SparkRuntimeException",
    "SparkUnsupportedOperationException",
    "StackOverflowError",
)


def _iter_causes(error: BaseException) -> Iterator[Any]:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def is_statement_error(error: BaseException) -> bool:
    """Return whether the statement itself caused the error, making it non-retryable.

    Unrecognised errors, such as a lost executor or a full disk, are not statement errors.
    """
    causes = list(_iter_causes(error))
    if not causes:
        return isinstance(error, RecursionError)
    sqlstates = {
        cause.getSqlState() or "" for cause in causes if "getSqlState" in dir(cause)
    }
    if not sqlstates.isdisjoint(_PATH_SQLSTATES):
        return False
    sqlstate_matches = any(
        state.startswith(_STATEMENT_SQLSTATE_CLASSES) for state in sqlstates
    )
    return sqlstate_matches or causes[-1].getClass().getName().endswith(
        _STATEMENT_EXCEPTION_CLASSES
    )
