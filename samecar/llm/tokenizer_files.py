"""Tokenizer definitions in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read the tokenizer definition from `filename` in `directory`, which defaults to `$TOKENIZER_DIR`.

    Operators serialise the definition with their tasks, so executors do not need access to the file.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, filename).read_text(encoding="utf-8")
