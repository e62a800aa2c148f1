"""Names for temporary columns."""

from uuid import uuid4


def temp_column_name() -> str:
    """Return a unique name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"
