"""Data validation errors that fail a job."""

from collections.abc import Iterable


class InvalidDataError(ValueError):
    """Raised when the input violates a constraint that downstream steps depend on."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise ``InvalidDataError`` if any required column is missing (case-sensitive)."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise InvalidDataError(
            f"Columns absent from {dataset_name}: {', '.join(missing)}"
        )
