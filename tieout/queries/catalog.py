"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

from tieout.queries import (
    auditing,
    cleaning,
    closing,
    learning,
    loading,
    matching,
    merging,
    streaming,
)

QUERIES = {
    name: value
    for module in (
        loading,
        cleaning,
        merging,
        auditing,
        matching,
        closing,
        streaming,
        learning,
    )
    for name, value in vars(module).items()
    if getattr(value, "__module__", None) == module.__name__
    and not name.startswith("_")
}
