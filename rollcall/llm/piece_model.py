"""Load a SentencePiece model as a piece table, with pre-tokenization and decoding.

Pieces and words are UTF-8 bytes, with the model's space marker replaced by a plain space.
"""

import os
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rollcall.llm.batches import sizes_to_offsets, get_bytes_and_offsets

ID_TYPE = np.dtype("<i4")

# Ranks are stored as big-endian bytes, which sort numerically and which Spark never has to copy.
RANK_BYTES = 3
NO_MERGE = bytes(RANK_BYTES)

_SPACE_MARKER = "▁"
_NEVER_MERGED_RANK = 256**RANK_BYTES - 1
# A unigram model scores out-of-vocabulary input this far below its lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_MODEL_TYPES = (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
_PieceType = ModelProto.SentencePiece

# A pair of adjacent bytes occurs in no piece, occurs only in longer pieces, or is itself a piece.
_APART, _DEPENDS, _GLUED = range(3)
# Sentinel for positions outside a piece; this byte never occurs in a multi-byte piece.
_BOUNDARY_BYTE = 0xFF

_PIECE_SCHEMA = pa.schema(
    {
        "piece": pa.binary(),
        "id": pa.binary(),
        "score": pa.float32(),
        "rank": pa.binary(),
        "born": pa.binary(),
        "expiries": pa.binary(),
        "lifetimes": pa.binary(),
    }
)


@dataclass(frozen=True)
class WordCodec:
    """Lookup tables that tasks use to split texts into words and decode token ids.

    ``bonds`` records whether a piece can span each byte pair. Where that depends on the surrounding
    bytes, ``contexts`` holds the pair with its two neighbours for each piece that contains it.
    """

    bonds: np.ndarray
    contexts: pa.Array
    surfaces: pa.Array
    unknown_id: int
    leading_space: bool

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text at positions no piece can span, so words can be encoded independently."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), _SPACE_MARKER, " "
        )
        if self.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = get_bytes_and_offsets(texts)
        pair_types = self.bonds.take(_encode_byte_pairs(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        ambiguous = np.flatnonzero(pair_types == _DEPENDS) + 1
        is_boundary[ambiguous] = ~self._within_a_piece(
            _encode_byte_contexts(ambiguous, data, is_boundary)
        )
        is_boundary[1:-1] |= pair_types == _APART
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return pa.ListArray.from_arrays(np.searchsorted(word_offsets, offsets), words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(flat_ids)), b""
        )
        prefix = b" " if self.leading_space else b""
        texts = [
            text.removeprefix(prefix).decode(errors="replace")
            for text in text_bytes.to_pylist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _within_a_piece(self, contexts: np.ndarray) -> np.ndarray:
        """Check whether each pair, in context, occurs at the start, middle or end of a piece."""
        variants = np.concatenate(
            [contexts, contexts | _BOUNDARY_BYTE << 24, contexts | _BOUNDARY_BYTE]
        )
        is_known = pc.is_in(variants, self.contexts).to_numpy(zero_copy_only=False)
        return is_known.reshape(3, len(contexts)).any(axis=0)


class PieceModel:
    """A lossless BPE or unigram model, with byte fallback and no normalisation.

    ``pieces`` holds each piece's bytes, packed ``id`` and ``score``. For BPE it also holds the
    merge history: ``rank`` is the rank of the final merge and ``born`` is the highest rank of any
    of the piece's merges. Indexed by suffix length, ``expiries`` holds the highest rank merged
    while that suffix is the last symbol, and ``lifetimes`` holds its running maximum.
    """

    def __init__(self, path: str | os.PathLike):
        proto = ModelProto.FromString(Path(path).read_bytes())
        _require_lossless(proto)
        self.is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
        surfaces = [
            _get_surface_bytes(entry, proto.trainer_spec.unk_surface)
            for entry in proto.pieces
        ]
        self.pieces = _build_piece_table(proto, surfaces, self.is_bpe)
        self.longest_piece = pc.max(pc.binary_length(self.pieces["piece"])).as_py()

        pair_types, contexts = _find_joinable_byte_pairs(
            self.pieces["piece"].combine_chunks()
        )
        unknown_id = proto.trainer_spec.unk_id
        leading_space = proto.normalizer_spec.add_dummy_prefix
        self.spelling = WordCodec(
            pair_types, contexts, pa.array(surfaces), unknown_id, leading_space
        )


def _require_lossless(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    checks = {
        "is neither BPE nor unigram": trainer.model_type not in _MODEL_TYPES,
        "has no byte fallback": not trainer.byte_fallback,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "marks spaces as suffixes": trainer.treat_whitespace_as_suffix,
        "has user-defined or unused pieces": any(
            entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for entry in proto.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"unsupported model: it {' and '.join(errors)}")


def _get_surface_bytes(entry: _PieceType, unk_surface: str) -> bytes:
    if entry.type == _PieceType.BYTE:
        return bytes([int(entry.piece.strip("<>"), 16)])
    text = {_PieceType.CONTROL: "", _PieceType.UNKNOWN: unk_surface}.get(
        entry.type, entry.piece
    )
    return text.replace(_SPACE_MARKER, " ").encode()


def _build_piece_table(
    proto: ModelProto, surfaces: list[bytes], is_bpe: bool
) -> pa.Table:
    """Build one row per piece, plus a fallback row for each byte that is not itself a piece."""
    entries = list(zip(surfaces, proto.pieces))
    scores = {
        text.decode(): entry.score
        for text, entry in entries
        if entry.type == _PieceType.NORMAL
    }
    rank_by_score = {
        score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1], 1)
    }
    ranks = {
        piece: rank_by_score[score] for piece, score in scores.items() if len(piece) > 1
    }
    fallback = {"score": min(rank_by_score) - _FALLBACK_PENALTY}
    rows = {}
    for piece_id, (surface, entry) in enumerate(entries):
        row = {
            "piece": surface,
            "id": np.array(piece_id, ID_TYPE).tobytes(),
            "score": entry.score,
        }
        if entry.type == _PieceType.BYTE:
            rows.setdefault(surface, row | fallback)
        elif entry.type == _PieceType.NORMAL:
            merge_history = _trace_bpe_merges(surface.decode(), ranks) if is_bpe else {}
            if merge_history is not None:
                rows[surface] = row | merge_history
    return pa.Table.from_pylist(list(rows.values()), _PIECE_SCHEMA)


def _trace_bpe_merges(piece: str, ranks: dict[str, int]) -> dict | None:
    """Run BPE on a piece's characters and return the merge history.

    Returns None if the merges do not produce the piece, in which case no text can encode to it.
    """
    symbols = list(piece)
    expiries = [0] * len(piece.encode())
    while len(symbols) > 1:
        pairs = enumerate(pairwise(symbols))
        rank, pos = min(
            (ranks.get(left + right, _NEVER_MERGED_RANK), pos)
            for pos, (left, right) in pairs
        )
        if rank == _NEVER_MERGED_RANK:
            return None
        suffix_index = len(symbols[-1].encode()) - 1
        expiries[suffix_index] = max(expiries[suffix_index], rank)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    max_merge_rank, expiries[-1] = max(expiries), _NEVER_MERGED_RANK
    merge_history = {
        "rank": [ranks.get(piece, 0)],
        "born": [max_merge_rank],
        "expiries": expiries,
        "lifetimes": accumulate(expiries, max),
    }
    return {
        name: b"".join(n.to_bytes(RANK_BYTES) for n in values)
        for name, values in merge_history.items()
    }


def _find_joinable_byte_pairs(pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
    data, offsets = get_bytes_and_offsets(pieces)
    pairs = _encode_byte_pairs(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    interior = np.flatnonzero(~is_boundary)
    pair_types = np.full(1 << 16, _APART, np.uint8)
    pair_types[pairs[interior - 1]] = _DEPENDS
    pair_types[pairs[offsets[:-1][np.diff(offsets) == 2]]] = _GLUED
    ambiguous = interior[pair_types[pairs[interior - 1]] == _DEPENDS]
    return pair_types, pa.array(
        np.unique(_encode_byte_contexts(ambiguous, data, is_boundary))
    )


def _encode_byte_contexts(
    positions: np.ndarray, data: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Pack the two bytes on each side of each position into a uint32, masking across boundaries."""
    first, left, right, last = (
        data.take(positions + shift, mode="clip").astype(np.uint32)
        for shift in (-2, -1, 0, 1)
    )
    first[is_boundary[positions - 1]] = last[is_boundary[positions + 1]] = (
        _BOUNDARY_BYTE
    )
    return first << 24 | left << 16 | right << 8 | last


def _encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
