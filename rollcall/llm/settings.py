"""Settings shared by the predefined queries and the corpus pipeline."""

import os
from pathlib import Path

from rollcall.llm.byte_pairs import BytePairTokenizer
from rollcall.llm.mixing import MixConfig
from rollcall.llm.piece_model import PieceModel

SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)


def load_byte_pair_tokenizer(folder: str | None = None) -> BytePairTokenizer:
    return BytePairTokenizer(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", folder)
    )


def load_piece_model(folder: str | None = None) -> PieceModel:
    return PieceModel(resolve_vocabulary_path("piece_bpe_32k.model", folder))


def resolve_vocabulary_path(filename: str, folder: str | None = None) -> Path:
    """Return the path to ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(folder, filename)
