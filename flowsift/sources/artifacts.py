"""Serialization of fitted objects as readable JSON, with arrays in a sidecar NumPy archive.

Nothing is pickled, so loading a model cannot execute arbitrary code.
"""

import dataclasses
import io
import json
from typing import Any, dataclass_transform

import numpy as np

_ARTIFACT_TYPES: dict[str, type] = {}


@dataclass_transform(frozen_default=True)
def artifact(cls: type) -> type:
    """Register a class as a serializable frozen dataclass. Fields may hold JSON values, arrays or other artifacts."""
    _ARTIFACT_TYPES[cls.__name__] = dataclasses.dataclass(frozen=True, eq=False)(cls)
    return cls


def encode(value: Any) -> tuple[bytes, bytes | None]:
    """Serialize a value to a JSON document and an archive of its arrays (``None`` if it has no arrays)."""
    arrays: dict[str, np.ndarray] = {}

    def encode_object(obj: Any) -> dict:
        if isinstance(obj, np.ndarray):
            key = str(len(arrays))
            arrays[key] = obj
            return {"@array": key}
        fields = {
            field.name: getattr(obj, field.name) for field in dataclasses.fields(obj)
        }
        return {"@kind": type(obj).__name__, **fields}

    document = json.dumps(
        value, default=encode_object, ensure_ascii=False, indent=1
    ).encode()
    if not arrays:
        return document, None
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    return document, archive.getvalue()


def decode(document: bytes, archive: bytes | None) -> Any:
    """Deserialize the output of ``encode``. The modules that define its artifact classes must already be imported."""
    arrays = np.load(io.BytesIO(archive), allow_pickle=False) if archive else {}

    def decode_object(fields: dict) -> Any:
        if "@array" in fields:
            return arrays[fields["@array"]]
        return (
            _ARTIFACT_TYPES[fields.pop("@kind")](**fields)
            if "@kind" in fields
            else fields
        )

    return json.loads(document, object_hook=decode_object)
