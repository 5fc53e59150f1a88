"""Finding tokenizer files: a path given by the caller or the folder named by TOKENIZER_DIR."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file, read where the job is started and sent to the tasks with it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
