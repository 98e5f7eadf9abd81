"""Encode documents as SentencePiece ids and decode them, without a shuffle.

A merge never spans two adjacent characters unless some piece contains that pair. Texts are split at
all such boundaries into *segments*, mostly words. Each task merges a distinct segment once (see
`PieceModel.merge`), verifies it against the sentencepiece library, and reassembles texts in Arrow.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from syncframe.llm.batches import (
    SLICE_BYTES,
    RaggedArray,
    sizes_to_offsets,
    as_byte_sequences,
    map_texts,
    slice_by_size,
)
from syncframe.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"
# A task clears its cache of merged segments once it exceeds this many characters.
MAX_CACHED_CHARACTERS = 3_000_000

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the directory set by TOKENIZER_DIR."""
    return PieceModel(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode(docs: DataFrame, model: PieceModel, verify: bool = True) -> DataFrame:
    """Add `ids`, the token ids of each full text without BOS or EOS; empty for a null text.

    With `verify`, the job fails if the output differs from the sentencepiece library's for any
    segment, or for the first full text in any slice of a batch.
    """
    ids = map_texts("text", lambda: _Encoder(model, verify), "array<int>")
    return docs.withColumn("ids", ids)


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add `decoded`, the text decoded from `ids`, matching the sentencepiece library's output.

    Null ids and null lists decode to empty text. Invalid UTF-8 bytes decode to U+FFFD.
    An out-of-vocabulary id fails the job.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for batch in batches:
            for row_slice in slice_by_size(
                batch.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield decoder(batch[row_slice])

    return rows.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, model: PieceModel, verify: bool = True) -> DataFrame:
    """Encode and then decode in one Python worker, so the ids are serialized to Spark only once."""

    def create_round_trip_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = _Encoder(model, verify)
        decoder = _Decoder(model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return encode_and_decode

    result = map_texts(
        "text", create_round_trip_fn, "struct<ids: array<int>, decoded: string>"
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class _Encoder:
    def __init__(self, model: PieceModel, verify: bool):
        self.model, self.library = model, None
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_characters = 0
        if verify:
            self.library = sentencepiece.SentencePieceProcessor(
                model_proto=model.serialized
            )
            self.unprefixed = sentencepiece.SentencePieceProcessor(
                model_proto=model.unprefixed()
            )
        # Whether a text can be split between two bytes: never inside a character or a piece.
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            separable[pair] = False
        self.separable = separable.ravel()

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments, text_offsets = self._cut(texts)
        distinct = segments.dictionary_encode()
        merged = self._merged(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        pieces = merged.take(distinct.indices)
        ids = pa.ListArray.from_arrays(pieces.offsets.take(text_offsets), pieces.values)
        if (
            self.library
            and self.library.encode(texts[0].as_py()) != ids[0].values.tolist()
        ):
            raise RuntimeError("the sentencepiece library encodes a text differently")
        return ids

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts, returning the segments and each text's first segment index."""
        prefixes = pc.if_else(pc.equal(texts, ""), "", self.model.prefix)
        spaced = pc.replace_substring(texts, SPACE_MARK, " ")
        normalized = as_byte_sequences(
            pc.binary_join_element_wise(prefixes, spaced, "")
        )
        data = normalized.values
        is_boundary = np.zeros(len(normalized.values) + 1, bool)
        is_boundary[1:-1] = self.separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[normalized.bounds] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return segments, np.searchsorted(offsets, normalized.bounds)

    def _merged(self, segments: list[str]) -> pa.Array:
        if self.known_characters > MAX_CACHED_CHARACTERS:
            self.known, self.known_characters = {}, 0
        uncached = [segment for segment in segments if segment not in self.known]
        ids = [self.model.merge(segment) for segment in uncached]
        if (
            self.library
            and uncached
            and self.unprefixed.encode(uncached, num_threads=1) != ids
        ):
            raise RuntimeError("the sentencepiece library merges a segment differently")
        self.known.update(zip(uncached, map(tuple, ids)))
        self.known_characters += sum(map(len, uncached))
        return pa.array(
            [self.known[segment] for segment in segments], pa.list_(pa.int32())
        )


class _Decoder:
    def __init__(self, model: PieceModel):
        # Null ids map to an extra sentinel piece that, like a control piece, produces no text.
        self.null_id = len(model.surfaces)
        self.surfaces = pa.array([*model.surfaces, b""], pa.binary())
        self.types = np.array([*model.types, CONTROL], np.int8)
        self.prefix = model.prefix

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        if pc.any(pc.greater_equal(id_lists.flatten(), self.null_id)).as_py():
            raise ValueError("an id is outside the vocabulary")
        ids = id_lists.flatten().fill_null(self.null_id)
        piece_bytes = as_byte_sequences(self.surfaces.take(ids))
        types = self.types.take(ids.to_numpy())
        texts = []
        for start, end in pairwise(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ):
            is_control = types[start:end] == CONTROL
            # Bytes on either side of a control piece never combine into one character.
            offsets = piece_bytes.bounds[
                [start, *(start + np.flatnonzero(is_control)), end]
            ]
            text = "".join(map(_decode_utf8, RaggedArray(piece_bytes.values, offsets)))
            starts_with_normal_piece = (
                text and types[start + is_control.argmin()] == NORMAL
            )
            texts.append(
                text.removeprefix(self.prefix) if starts_with_normal_piece else text
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", str(data, "utf-8", "surrogateescape"))
