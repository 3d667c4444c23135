"""Locate and read tokenizer definitions in the JSON format of the `tokenizers` library."""

import os
from pathlib import Path

from matchcast.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_definition(filename: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer file from a local directory, which defaults to `$TOKENIZER_DIR`.

    Jobs send the contents to their tasks, so the file does not need to exist on the executors.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise InputError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    path = Path(tokenizer_dir, filename)
    if not path.is_file():
        raise InputError(f"tokenizer {path} not found")
    return path.read_text(encoding="utf-8")
