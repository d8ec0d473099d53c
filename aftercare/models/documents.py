"""JSON serialisation for models. Every model is a dataclass of numbers, strings and nested dataclasses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, is_dataclass
from typing import Any, get_args, get_origin, get_type_hints


def to_document(model: Any) -> Any:
    """Convert a model to a JSON-serialisable dict, or return None if ``model`` is None."""
    return None if model is None else asdict(model)


def from_document(target_type: Any, document: Any) -> Any:
    """Deserialise a ``document`` produced by :func:`to_document` into ``target_type``."""
    if document is not None and is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        return target_type(
            **{
                name: from_document(field_types[name], value)
                for name, value in document.items()
            }
        )
    if get_origin(target_type) is Sequence:
        return [
            from_document(get_args(target_type)[0], element) for element in document
        ]
    return document
