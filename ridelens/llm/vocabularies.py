"""Path resolution for pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_tokenizer_path(name: str | os.PathLike) -> Path:
    """Resolve a relative path against ``TOKENIZER_DIR``; return an absolute path unchanged.

    Only the driver reads the file; its lookup tables are serialised with the tasks.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise FileNotFoundError(
            f"no tokenizer at {path}; give a full path or set TOKENIZER_DIR"
        )
    return path
