"""Precondition errors, and the failure types that jobs isolate to the affected delivery or table."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException

# Errors raised by Spark jobs or statements after any retries are exhausted, and by file systems and catalogs.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError)


class Refusal(Exception):
    """A job rejected its input before making any changes."""


class StageNotFoundError(Refusal):
    """The stage folder does not exist, which is not the same as a day on which nothing was delivered."""


class InvalidCarryRuleError(Refusal):
    """A feed's carry-forward rule is not a valid predicate on its history table's columns."""


class IncompleteRawLoadError(Refusal):
    """The ledger shows that the last attempt to load a RAW table did not succeed."""


def summarize_error(error: Exception) -> str:
    """Return a one-line error message without the stack trace."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    lines = (message or "").strip().splitlines() or [type(error).__name__]
    if isinstance(error, PythonException):
        return next((line for line in reversed(lines) if "Error: " in line), lines[-1])
    return lines[0]
