"""Load vocabulary files for public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file as text. A relative ``path`` is resolved against ``$TOKENIZER_DIR``, if set.

    The file is read on the driver and distributed to the executors from there.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
