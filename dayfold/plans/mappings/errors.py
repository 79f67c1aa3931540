"""Mapping validation errors. All are raised before the target table is modified."""

from dayfold.errors import Refusal


class MappingError(Refusal, ValueError):
    """The mapping itself is missing, ambiguous or malformed."""


class VariableError(MappingError):
    """The run variables that a mapping needs are missing, ambiguous or malformed."""
